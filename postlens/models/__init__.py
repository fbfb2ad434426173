"""Training, scoring and auditing of the sentiment models."""
