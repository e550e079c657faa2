WITH {{norm}}, {{model}}
SELECT n.*, p.PlantKey FROM norm n
JOIN plants p ON p.EIA_FacilityID = n.facility AND p.Generator = n.generator
