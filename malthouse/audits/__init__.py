"""Data quality audits of the bronze layer and the effects of cleaning it."""
