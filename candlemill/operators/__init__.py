"""DataFrame-to-DataFrame transformations that process all symbols at once and reference no tables."""
