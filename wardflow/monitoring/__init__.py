"""Model performance monitoring: evaluate risk scores against observed outcomes."""
