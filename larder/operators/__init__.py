"""Table operators: typed ingestion, current-row selection, co-grouping and
reports, keyed aggregation, exact and approximate statistics, graphs."""
