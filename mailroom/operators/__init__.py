"""DataFrame operators over raw mail text and stored mail tables."""
