WITH {{norm}}, {{model}}
SELECT * FROM outage_view
WHERE OutageStartTimestamp >= TIMESTAMP '2024-01-01' AND OutageStartTimestamp < TIMESTAMP '2024-07-01'
