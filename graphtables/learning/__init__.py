"""Models that predict missing properties and edges from their graph neighbourhood."""
