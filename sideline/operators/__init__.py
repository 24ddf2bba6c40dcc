"""DataFrame transformations. They take no paths, but some materialize intermediate results in scratch space."""
