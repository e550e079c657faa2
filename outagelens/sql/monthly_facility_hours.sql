WITH {{norm}}, {{model}}
SELECT EIA_FacilityID, year(OutageStartTimestamp)::BIGINT AS Year, month(OutageStartTimestamp)::BIGINT AS Month,
       count(*)::BIGINT AS events, sum(OutageDurationHours)::DOUBLE AS hours
FROM outage_view WHERE EIA_FacilityID IS NOT NULL GROUP BY ALL
