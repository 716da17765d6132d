"""General-purpose DataFrame operators that Spark does not provide. They contain no transit-specific logic.

Each operator bounds the work per task, regardless of the number of rows in a single key, group or graph.
"""
