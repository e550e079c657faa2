WITH {{norm}}, {{model}},
d AS (SELECT PlantKey, period, count(*) AS rows FROM keyed GROUP BY ALL)
SELECT PlantKey, period, rows::BIGINT AS rows,
       (rows - 1 + CASE WHEN lag(period) OVER w IS NULL OR period - lag(period) OVER w <> 1 THEN 1 ELSE 0 END)::BIGINT AS starts
FROM d WINDOW w AS (PARTITION BY PlantKey ORDER BY period)
