WITH {{norm}}, {{feed}},
hist AS (SELECT * FROM norm WHERE period IS NOT NULL),
r AS (SELECT * FROM incoming_ok WHERE facility IS NOT NULL AND generator IS NOT NULL)
SELECT r.run_id, r.seq, r.period, r.facility, r.generator FROM r
WHERE EXISTS (SELECT 1 FROM hist h WHERE h.period = r.period AND h.facility = r.facility AND h.generator = r.generator)
  AND NOT EXISTS (
    SELECT 1 FROM hist h
    WHERE h.period = r.period AND h.facility = r.facility AND h.generator = r.generator
      AND h.facilityName IS NOT DISTINCT FROM r.facilityName AND h.capacity IS NOT DISTINCT FROM r.capacity
      AND h.outage IS NOT DISTINCT FROM r.outage AND h.percentOutage IS NOT DISTINCT FROM r.percentOutage)
