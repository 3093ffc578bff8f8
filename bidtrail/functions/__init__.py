"""Column expressions shared by the ingestion jobs and analyses."""
