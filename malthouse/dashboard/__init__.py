"""Dashboard KPIs, charts and tables, plus additional reports on the gold layer."""
