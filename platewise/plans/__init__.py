"""Join, ranking and matrix patterns that stay parallel under heavy key skew."""
