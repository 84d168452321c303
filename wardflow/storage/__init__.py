"""Storage layer: the data root, incrementally maintained tables and audit logs."""
