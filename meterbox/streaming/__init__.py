"""Structured Streaming loads of monthly files as they arrive."""
