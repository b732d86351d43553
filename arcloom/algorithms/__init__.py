"""Graph algorithms implemented as sequences of joins and aggregations."""
