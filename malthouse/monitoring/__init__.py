"""Pipeline monitoring across all sites, based on run reports, log events and API responses."""
