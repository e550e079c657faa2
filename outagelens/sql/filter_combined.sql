WITH {{norm}}, {{model}}
SELECT * FROM outage_view
WHERE EIA_FacilityID = '8055' AND regexp_matches(PlantName, 'coldwater', 'i')
  AND OutageStartTimestamp >= TIMESTAMP '2023-01-01'
