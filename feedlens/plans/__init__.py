"""Reports, ingest and audit plans, and jobs over a folder of tables."""
