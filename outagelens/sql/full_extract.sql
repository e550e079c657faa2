WITH {{feed}}
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage, outageType,
       1::BIGINT AS batch, seq
FROM capped
WHERE run_id = 1 AND period IS NOT NULL AND facility IS NOT NULL AND generator IS NOT NULL
