"""DataFrame transformations for the three studies."""
