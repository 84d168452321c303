"""End-to-end jobs that orchestrate the other packages over one data root."""
