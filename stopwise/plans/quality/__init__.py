"""Data quality checks for issues that silently drop, duplicate or distort departures."""
