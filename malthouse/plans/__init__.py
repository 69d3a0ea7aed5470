"""End-to-end jobs: the load from the source API to gold, its scheduled variant and its recovery drills."""
