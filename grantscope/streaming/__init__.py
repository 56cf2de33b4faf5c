"""Structured Streaming jobs that process exported responses as they arrive."""
