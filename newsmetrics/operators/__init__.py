"""DataFrame-to-DataFrame operators: metrics, articles, enrichment and quality views."""
