"""Storage layer: scratch space, run-partitioned datasets and keyed tables with merge support."""
