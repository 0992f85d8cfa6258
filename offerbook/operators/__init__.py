"""DataFrame transformations for ingestion, repair and reporting."""
