"""DataFrame operators: cleaning, duplicates, modelling, marts, metrics,
quality checks, selections and analytics."""
