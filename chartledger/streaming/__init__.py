"""Structured Streaming jobs: tables kept current as feed files arrive."""
