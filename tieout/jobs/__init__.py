"""Idempotent multi-step jobs that persist their results."""
