"""The pipeline: conform, ingest, reports, analyses, audits and batch-by-batch history."""
