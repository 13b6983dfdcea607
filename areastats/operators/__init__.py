"""DataFrame operators: entities, weighted statistics, ordered statistics, geometry, levy impact."""
