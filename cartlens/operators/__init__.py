"""DataFrame operators: clickstream features, sessions, encoding, splits, metrics, trees."""
