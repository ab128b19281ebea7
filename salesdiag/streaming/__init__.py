"""Structured Streaming jobs over the monthly sales feed."""
