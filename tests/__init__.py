"""Tests for the wardflow library."""
