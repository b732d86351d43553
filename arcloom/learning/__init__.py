"""Models trained on a graph's links. All are deterministic across runs."""
