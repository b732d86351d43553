"""Column-level building blocks: the line grammar, number formats and small SQL helpers."""
