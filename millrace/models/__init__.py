"""Statistical models learned from the log: traffic patterns and order rejection risk."""
