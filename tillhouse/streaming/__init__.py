"""Structured Streaming jobs. None uses a watermark, so late responses are never dropped."""
