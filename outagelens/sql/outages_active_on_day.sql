WITH {{norm}}, {{model}}
SELECT * FROM outage_view
WHERE OutageStartTimestamp <= TIMESTAMP '2025-06-15' AND OutageEndTimestamp > TIMESTAMP '2025-06-15'
