WITH {{norm}}, {{model}},
r AS (SELECT 'raw' AS tbl, row_number() OVER (ORDER BY batch, seq)::BIGINT AS position, seq::BIGINT AS row_key FROM outage_obs),
p AS (SELECT 'dim_plant' AS tbl, row_number() OVER (ORDER BY PlantKey)::BIGINT AS position, PlantKey AS row_key FROM plants),
d AS (SELECT 'dim_date' AS tbl, row_number() OVER (ORDER BY DateKey)::BIGINT AS position, DateKey AS row_key FROM dates),
f AS (SELECT 'fact_outage' AS tbl, row_number() OVER (ORDER BY OutageKey)::BIGINT AS position, OutageKey AS row_key FROM fact)
SELECT tbl AS "table", position, row_key FROM (
  SELECT * FROM r UNION ALL SELECT * FROM p UNION ALL SELECT * FROM d UNION ALL SELECT * FROM f
) WHERE position <= 5
