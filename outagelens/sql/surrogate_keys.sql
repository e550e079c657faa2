WITH {{norm}}, {{model}}
SELECT f.OutageKey, f.PlantKey, p.EIA_FacilityID, p.Generator, f.OutageStartTimestamp, f.OutageEndTimestamp
FROM fact f JOIN plants p USING (PlantKey)
