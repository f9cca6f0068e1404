"""DataFrame operators: validation, numbering, slices, joins, payloads, HTTP."""
