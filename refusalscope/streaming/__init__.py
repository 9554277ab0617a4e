"""Structured Streaming jobs: restart-safe file ingestion and live refusal monitoring."""
