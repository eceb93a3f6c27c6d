"""Jobs: ingestion, presentation tables, reports, audits and whole-pipeline runs."""
