WITH {{norm}}, {{feed}}, {{history}}
SELECT x.run_id, s.stop_offset FROM extract_runs x LEFT JOIN stop_pages s USING (run_id)
