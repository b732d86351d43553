"""DataFrame transformations for network text and stored graphs."""
