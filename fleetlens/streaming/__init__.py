"""Structured Streaming jobs over the server event stream: ingest, window counts and alerting."""
