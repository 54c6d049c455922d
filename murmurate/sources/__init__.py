"""Scans of the raw inputs, topic sources and sinks, and the corpus CSV."""
