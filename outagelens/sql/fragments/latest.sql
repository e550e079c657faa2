latest AS (
  SELECT * FROM norm WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, facility, generator ORDER BY batch DESC, seq DESC) = 1
)
