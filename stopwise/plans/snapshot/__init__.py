"""Build each feed's current typed tables from the raw load history."""
