"""DataFrame-in, DataFrame-out operators of the ingestion jobs."""
