"""DataFrame operators: cleaning, enrichment, metrics and analyses."""
