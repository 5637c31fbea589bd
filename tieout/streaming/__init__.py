"""Structured Streaming jobs that keep alerts current as export files arrive."""
