WITH {{norm}}
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage, batch, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY period, facility, generator ORDER BY batch DESC, seq DESC) AS rn
  FROM norm
) WHERE rn = 1
