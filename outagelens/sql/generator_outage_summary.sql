WITH {{norm}}, {{model}}
SELECT PlantKey, any_value(EIA_FacilityID) AS EIA_FacilityID, any_value(Generator) AS Generator,
       count(*)::BIGINT AS events, sum(OutageDurationHours)::DOUBLE AS total_hours,
       max(OutageDurationHours)::DOUBLE AS longest_hours, min(OutageStartTimestamp) AS first_start,
       max(OutageEndTimestamp) AS last_end
FROM outage_view GROUP BY PlantKey
