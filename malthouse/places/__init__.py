"""Geospatial analysis and entity resolution for places."""
