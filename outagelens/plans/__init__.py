"""Plans of the outage model, queries, reports and extract jobs."""
