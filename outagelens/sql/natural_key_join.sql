WITH {{norm}}, {{model}}
SELECT f.OutageKey, f.PlantKey, p.EIA_FacilityID, p.Generator, f.OutageStartTimestamp
FROM fact f LEFT JOIN plants p USING (PlantKey)
