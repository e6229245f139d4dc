"""Default risk and credit scores of applicants."""
