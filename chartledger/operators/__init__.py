"""DataFrame operators: filters, joins, measures, ranking, disclosure, load tracking."""
