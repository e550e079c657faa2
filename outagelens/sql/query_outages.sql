WITH {{norm}}, {{model}},
m AS (
  SELECT * FROM outage_view WHERE EIA_FacilityID = '8055' AND OutageStartTimestamp >= TIMESTAMP '2024-01-01'
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY OutageStartTimestamp DESC, PlantKey, OutageKey)::BIGINT AS position,
         count(*) OVER ()::BIGINT AS total
  FROM m
)
SELECT * FROM ranked WHERE position > 50 AND position <= 100
