"""DataFrame operators: profiling, validation, encoding, splitting, neighbour search, voting and metrics."""
