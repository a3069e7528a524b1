"""Reading landed files and tables, ingestion and the published table."""
