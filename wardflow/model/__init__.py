"""The 30-day readmission model: splits, preprocessing, fitting and scoring."""
