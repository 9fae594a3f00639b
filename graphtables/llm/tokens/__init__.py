"""Tokenization: token counting, encoding, decoding and binary shard storage."""
