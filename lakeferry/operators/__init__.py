"""General-purpose DataFrame algorithms that stay distributed under heavy key skew."""
