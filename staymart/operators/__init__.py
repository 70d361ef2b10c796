"""DataFrame-to-DataFrame operators: cleansing, joins, aggregates, checks,
incremental loads, listing history, sketches and learned models."""
