WITH {{norm}}, {{feed}}, {{history}}
SELECT f.run_id, f.page_offset, f.seq, f.period, f.facility, f.generator
FROM fresh f JOIN stop_pages s USING (run_id)
WHERE f.page_offset > s.stop_offset
