"""Generic DataFrame operators: columns, filters, joins, snapshots, changes, quality, top-k."""
