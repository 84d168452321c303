"""LLM training data preparation: filtering, deduplication, tokenization, sequence packing and chat data."""
