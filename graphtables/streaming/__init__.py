"""Structured Streaming jobs that update graph results as new data arrives."""
