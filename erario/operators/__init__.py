"""DataFrame -> DataFrame steps: cleaning, star schema, joins, graph components."""
