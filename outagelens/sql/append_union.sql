WITH {{feed}}
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage,
       NULL::VARCHAR AS outageType, batch, seq FROM outage_obs
UNION ALL
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage, outageType,
       (SELECT max(batch) + 1 FROM outage_obs) AS batch, seq
FROM kept WHERE run_id = 12
