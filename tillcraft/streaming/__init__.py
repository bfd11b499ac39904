"""Continuous ingest with Structured Streaming: pushed feedback and landed sales files."""
