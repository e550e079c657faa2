WITH {{norm}}
SELECT period, facility, generator, count(*)::BIGINT AS rows,
       count(DISTINCT (facilityName, capacity, outage, percentOutage))::BIGINT AS versions,
       count(DISTINCT batch)::BIGINT AS batches
FROM norm WHERE period IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
