"""Job configuration checks and window plans."""
