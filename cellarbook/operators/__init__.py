"""DataFrame-to-DataFrame operators: cleaning, reconciliation, revenue, scoring, quality, profiling."""
