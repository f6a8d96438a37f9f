"""Structured Streaming jobs that keep reports current as events arrive."""
