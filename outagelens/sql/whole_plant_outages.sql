WITH {{norm}}, {{latest}},
days AS (
  SELECT facility, period, n, sum(outage) AS mw
  FROM latest JOIN (SELECT facility, count(DISTINCT generator)::BIGINT AS n FROM latest GROUP BY ALL) USING (facility)
  GROUP BY ALL HAVING count(*) = n
),
starts AS (
  SELECT *, coalesce(period - lag(period) OVER (PARTITION BY facility ORDER BY period) <> 1, true)::INT AS opens FROM days
),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY facility ORDER BY period) AS run FROM starts)
SELECT facility, min(period) AS start_day, max(period) + 1 AS end_day, n AS generators, 24 * sum(mw) AS lost_mwh
FROM runs GROUP BY facility, n, run
