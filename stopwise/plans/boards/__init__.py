"""Departure boards: the next scheduled departures at a station, for a single query time or a request log."""
