WITH {{norm}}, {{model}}
SELECT * FROM outage_view WHERE PlantKey = 1
