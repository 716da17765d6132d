"""Network topology of each feed, derived from its trips regardless of calendar and headway bands."""
