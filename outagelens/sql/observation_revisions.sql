WITH {{feed}}, {{norm}},
loads AS (
  SELECT period, facility, generator, capacity, outage, percentOutage, batch AS load, seq FROM norm WHERE period IS NOT NULL
  UNION ALL
  SELECT period, facility, generator, capacity, outage, percentOutage,
         coalesce((SELECT max(batch) FROM outage_obs), 0) + run_id, seq
  FROM incoming_ok JOIN failures USING (run_id)
  WHERE NOT failed AND facility IS NOT NULL AND generator IS NOT NULL
),
reports AS (
  SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY period, facility, generator, load ORDER BY seq DESC) = 1
),
marked AS (
  SELECT *, lag(load) OVER w IS NULL OR capacity IS DISTINCT FROM lag(capacity) OVER w
         OR outage IS DISTINCT FROM lag(outage) OVER w OR percentOutage IS DISTINCT FROM lag(percentOutage) OVER w AS starts
  FROM reports WINDOW w AS (PARTITION BY period, facility, generator ORDER BY load)
)
SELECT period, facility, generator, row_number() OVER w AS version, capacity, outage, percentOutage,
       load AS from_load, lead(load) OVER w AS to_load
FROM marked WHERE starts WINDOW w AS (PARTITION BY period, facility, generator ORDER BY load)
