"""DataFrame operators: cleaning, enrichment, star building, audits, masters, baskets."""
