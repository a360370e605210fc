"""Generic table operators: transforms, data-quality checks, ranking, history, graphs."""
