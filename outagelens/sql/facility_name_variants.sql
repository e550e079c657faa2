SELECT facility, count(DISTINCT facilityName)::BIGINT AS names, count(DISTINCT generator)::BIGINT AS generators
FROM outage_obs WHERE facility IS NOT NULL
GROUP BY facility HAVING count(DISTINCT facilityName) > 1
