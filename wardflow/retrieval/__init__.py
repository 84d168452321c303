"""Admission document search, retrieval evaluation and grounded answers with citations."""
