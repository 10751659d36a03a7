"""Generic DataFrame operators: projections, joins, aggregates, merges, writers, checks."""
