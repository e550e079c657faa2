WITH {{norm}}, {{model}}
SELECT p.EIA_FacilityID, p.PlantName, sum(f.OutageDurationHours)::DOUBLE AS OutageDurationHours
FROM fact f LEFT JOIN plants p USING (PlantKey)
WHERE p.EIA_FacilityID IS NOT NULL AND p.PlantName IS NOT NULL
GROUP BY ALL
