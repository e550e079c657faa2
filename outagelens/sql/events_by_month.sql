WITH {{norm}}, {{model}}
SELECT d.Year, d.Month, count(*)::BIGINT AS OutageEvents
FROM fact f JOIN dates d USING (DateKey) GROUP BY ALL
