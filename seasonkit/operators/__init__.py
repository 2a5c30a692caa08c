"""Generic DataFrame operators: panels, joins, page parsing, sets and JSON."""
