"""Geospatial analysis of stations and route shapes."""
