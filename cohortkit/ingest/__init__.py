"""Jobs that ingest raw data deliveries into typed, persisted tables."""
