WITH {{norm}}, {{model}},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY OutageStartTimestamp DESC, PlantKey, OutageKey)::BIGINT AS position
  FROM outage_view
)
SELECT * FROM ranked WHERE position > 2000 AND position <= 3000
