"""Demand analysis based on the departure board request log."""
