"""The churn classifier pipeline."""
