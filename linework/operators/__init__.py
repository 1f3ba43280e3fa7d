"""DataFrame operators: tokens, records, aggregates, joins, ordering, batches and sketches."""
