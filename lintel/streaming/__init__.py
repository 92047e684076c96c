"""Streaming jobs. Each run processes the files that arrived since the last run with the same ``output_dir``."""
