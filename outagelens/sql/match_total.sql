WITH {{norm}}, {{model}}
SELECT count(*)::BIGINT AS total FROM outage_view
WHERE EIA_FacilityID = '8055' AND OutageStartTimestamp >= TIMESTAMP '2024-01-01'
