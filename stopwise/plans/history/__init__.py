"""Load auditing and change tracking based on the feed load history."""
