SELECT facility, generator, count(*)::BIGINT AS names
FROM (SELECT DISTINCT facility, generator, facilityName FROM outage_obs
      WHERE facility IS NOT NULL AND generator IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
