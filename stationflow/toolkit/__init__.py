"""Domain-independent utilities for exact, skew-tolerant ranking, quantiles, run detection and search."""
