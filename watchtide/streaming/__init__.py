"""Structured Streaming jobs over the message topic. Each resumes from its progress folder."""
