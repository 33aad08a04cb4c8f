"""Reading the stored tables and request logs, and writing results."""
