"""Structured Streaming jobs that apply retention as rows arrive."""
