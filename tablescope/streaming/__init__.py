"""Structured Streaming jobs: upload intake and a running column profile."""
