"""A bronze, silver and gold data lake for a directory of breweries, built on PySpark."""
