WITH {{norm}}, {{feed}}, {{history}},
run AS (SELECT * FROM extract_runs WHERE run_id = 12),
stop12 AS (SELECT stop_offset FROM stop_pages WHERE run_id = 12),
before_stop AS (
  SELECT f.* FROM fresh f, run
  WHERE f.run_id = 12
    AND (NOT run.early_stop OR (SELECT count(*) FROM stop12) = 0
         OR f.page_offset < (SELECT stop_offset FROM stop12))
),
ranked_new AS (
  SELECT b.*, row_number() OVER (ORDER BY page_offset, pos) AS rk FROM before_stop b
),
added AS (
  SELECT r.period, r.facility, r.facilityName, r.generator, r.capacity, r.outage, r.percentOutage, r.outageType,
         (SELECT max(batch) + 1 FROM norm) AS batch, r.seq
  FROM ranked_new r, run
  WHERE (run.max_records <= 0 OR r.rk <= run.max_records)
    AND r.facility IS NOT NULL AND r.generator IS NOT NULL
),
stacked AS (
  SELECT period, facility, facilityName, generator, capacity, outage, percentOutage,
         NULL::VARCHAR AS outageType, batch, seq FROM norm
  UNION ALL SELECT * FROM added
)
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage, outageType, batch, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY period, facility, generator ORDER BY batch DESC, seq DESC) AS rn
  FROM stacked
) WHERE rn = 1
