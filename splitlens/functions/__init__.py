"""Column-level building blocks: metric catalogue, hashing, rounding and test tail probabilities."""
