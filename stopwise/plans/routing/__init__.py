"""Routing between stations by ride count, running time and timetable."""
