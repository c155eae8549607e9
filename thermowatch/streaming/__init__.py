"""Structured Streaming jobs: detectors, history archive and context state feeds."""
