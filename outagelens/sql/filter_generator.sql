WITH {{norm}}, {{model}}
SELECT * FROM outage_view WHERE Generator = '1'
