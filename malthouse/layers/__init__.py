"""The bronze, silver and gold data lake layers and the quality gates between them."""
