"""Data-quality rules, quality gates and cross-layer audits."""
