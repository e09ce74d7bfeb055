"""Structured Streaming jobs: upload folders and the arrival log read as streams."""
