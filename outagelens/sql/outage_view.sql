WITH {{norm}}, {{model}}
SELECT * FROM outage_view
