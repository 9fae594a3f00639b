"""Query plan utilities for graph processing at scale: checkpoints, edge layout, skew handling."""
