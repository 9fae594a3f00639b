"""Shared utilities for the corpus operators: batching, tokenisation, hashing and model fitting."""
