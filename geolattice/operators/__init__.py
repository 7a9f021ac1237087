"""Table-level operators: cleaning, search, spatial joins, statistics, layout, clustering."""
