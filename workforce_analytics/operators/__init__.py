"""DataFrame operators: joins, reports, ranking, change feed, features, model work."""
