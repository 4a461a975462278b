"""Train, score, explain and persist tree-based demand models."""
