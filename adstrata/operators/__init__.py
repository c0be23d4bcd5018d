"""DataFrame operators: features, neighbour search, clustering, scoring and naming."""
