WITH {{norm}}, {{model}}
SELECT * FROM outage_view WHERE regexp_matches(PlantName, 'ridge|ÉNERGIE', 'i')
