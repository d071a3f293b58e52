"""DataFrame -> DataFrame building blocks: keys, graph, scoring, funding aggregates, ALS."""
