WITH {{norm}}
SELECT period, count(*)::BIGINT AS rows, count(DISTINCT (facility, generator))::BIGINT AS generators,
       count(DISTINCT facility)::BIGINT AS facilities
FROM norm WHERE period IS NOT NULL GROUP BY period
