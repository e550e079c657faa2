WITH {{norm}}, {{model}},
days AS (SELECT DISTINCT PlantKey, facility, generator, period FROM keyed),
flag AS (
  SELECT *, CASE WHEN lag(period) OVER w IS NULL OR period - lag(period) OVER w <> 1 THEN 1 ELSE 0 END AS is_new
  FROM days WINDOW w AS (PARTITION BY PlantKey ORDER BY period)
),
isl AS (
  SELECT *, sum(is_new) OVER (PARTITION BY PlantKey ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl
  FROM flag
),
ev AS (SELECT PlantKey, facility, generator, min(period) AS s, max(period) AS l FROM isl GROUP BY PlantKey, facility, generator, isl)
SELECT row_number() OVER (ORDER BY PlantKey, s)::BIGINT AS OutageKey, PlantKey,
       (year(s) * 10000 + month(s) * 100 + day(s))::BIGINT AS DateKey,
       s::TIMESTAMP AS OutageStartTimestamp, (l + 1)::TIMESTAMP AS OutageEndTimestamp,
       ((l - s + 1) * 24)::DOUBLE AS OutageDurationHours,
       facility || '-' || generator || '-' || (year(s) * 10000 + month(s) * 100 + day(s))::BIGINT::VARCHAR AS EIA_OutageID
FROM ev
