"""Structured Streaming jobs that update tables incrementally. Results do not depend on micro-batch boundaries."""
