"""DataFrame-in, DataFrame-out operators: windows, joins, rolling scans, layout, loops."""
