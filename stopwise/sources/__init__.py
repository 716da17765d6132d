"""I/O for stored tables, the landing directory, feed deliveries and output sinks."""
