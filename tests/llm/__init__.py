"""Tests for the corpus operators. All texts and chats are synthetic."""
