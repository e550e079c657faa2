WITH {{norm}}, {{model}}
SELECT * FROM outage_view WHERE EIA_FacilityID = '8055'
