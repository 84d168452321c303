"""Clinical event messages: contract validation, idempotent delivery and late arrivals."""
