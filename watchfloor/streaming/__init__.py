"""Structured Streaming: landing the collector's delivery feed and merging it into the snapshot."""
