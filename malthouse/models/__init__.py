"""Models that impute missing listing values and forecast pipeline metrics. All are fitted using aggregations."""
