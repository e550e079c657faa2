WITH {{norm}}, {{model}},
r AS (
  SELECT row_number() OVER (ORDER BY OutageDurationHours DESC, OutageStartTimestamp, OutageKey)::BIGINT AS position, *
  FROM outage_view
)
SELECT * FROM r WHERE position <= 20
