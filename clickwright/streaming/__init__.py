"""Structured Streaming jobs over the impression and click logs."""
