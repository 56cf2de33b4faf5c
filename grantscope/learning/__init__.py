"""Machine learning and heuristic models built on the catalog."""
