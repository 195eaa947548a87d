"""Table sources and sinks. Nothing in this package overwrites or deletes a stored table."""
