"""DataFrame-to-DataFrame transformations. They take no paths and persist only intermediate results."""
