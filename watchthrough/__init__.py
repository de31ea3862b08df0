"""Episode and season completion analytics on Spark."""
