"""General DataFrame operators: dense numbering, running totals, range
expansion, day runs (gaps and islands), keep-latest deduplication and checks."""
