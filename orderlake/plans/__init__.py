"""The lake's plans: ingestion, table builds, analytics, quality reports and maintenance."""
