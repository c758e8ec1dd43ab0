"""Structured Streaming jobs: continuous normalization, running volumes and file-by-file loading."""
