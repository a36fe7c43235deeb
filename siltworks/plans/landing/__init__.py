"""Ad platform ingestion: request planning, API responses and landed records."""
