"""DataFrame transformations for a migration, and the data quality checks that accompany it."""
