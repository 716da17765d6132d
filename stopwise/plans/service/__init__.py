"""Daily scheduled service metrics by station and by line."""
