"""DataFrame -> DataFrame steps: ingestion, numbering, dimensions and metrics."""
