"""Structured Streaming jobs. Each resumes from its state folder after a shutdown or crash."""
