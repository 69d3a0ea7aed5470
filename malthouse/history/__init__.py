"""Change tracking for places across runs, and the tables that persist their history."""
