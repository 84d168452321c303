"""Gold layer: patient summaries and point-in-time features as of discharge."""
