WITH {{norm}}, {{feed}}, {{history}}
SELECT run_id, seq, period, facility, generator FROM fresh WHERE run_id = 12
