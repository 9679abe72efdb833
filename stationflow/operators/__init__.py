"""DataFrame transformations for parsing, merging and analysis."""
