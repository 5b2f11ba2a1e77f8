"""Data quality analyses of the rows the cleaning rules reject and the issues they miss."""
