"""DataFrame operators: keys, dimensions, quality checks, metrics, vectors and the query log."""
