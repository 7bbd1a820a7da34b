"""Structured Streaming jobs that keep experiment results current as activity arrives."""
