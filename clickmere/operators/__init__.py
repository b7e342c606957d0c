"""DataFrame-to-DataFrame transformations. Operators never publish tables."""
