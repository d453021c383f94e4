"""DataFrame operators: parsing, filters, running state, windows, joins, sequence patterns, web analytics."""
