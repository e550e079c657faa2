WITH {{norm}}, latest AS (
  SELECT * FROM norm WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, facility, generator ORDER BY batch DESC, seq DESC) = 1
)
SELECT facility, year(period)::BIGINT AS "Year", month(period)::BIGINT AS "Month", count(*)::BIGINT AS generator_days,
       (count(*) - count(outage))::BIGINT AS unknown_days, 24 * sum(outage) AS lost_mwh
FROM latest GROUP BY ALL
