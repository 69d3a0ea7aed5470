"""Approximate aggregations using fixed-size sketches, for queries that do not need exact results."""
