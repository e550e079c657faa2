plants AS (
  SELECT row_number() OVER (ORDER BY facility, generator, facilityName NULLS FIRST)::BIGINT AS PlantKey,
         facility AS EIA_FacilityID, facilityName AS PlantName,
         'Unit ' || generator AS UnitName, generator AS Generator
  FROM (SELECT DISTINCT facility, facilityName, generator FROM norm
        WHERE facility IS NOT NULL AND generator IS NOT NULL)
),
dates AS (
  SELECT (year(period) * 10000 + month(period) * 100 + day(period))::BIGINT AS DateKey,
         period AS Date, year(period)::BIGINT AS Year, month(period)::BIGINT AS Month,
         dayname(period) AS DayOfWeek, dayofweek(period) IN (0, 6) AS IsWeekend
  FROM (SELECT DISTINCT period FROM norm WHERE period IS NOT NULL)
),
keyed AS (
  SELECT n.*, p.PlantKey FROM norm n
  JOIN plants p ON p.EIA_FacilityID = n.facility AND p.Generator = n.generator
  WHERE n.period IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN lag(period) OVER w IS NULL OR period - lag(period) OVER w <> 1 THEN 1 ELSE 0 END AS is_new
  FROM keyed WINDOW w AS (PARTITION BY PlantKey ORDER BY period)
),
tagged AS (
  SELECT *, sum(is_new) OVER (PARTITION BY PlantKey ORDER BY period, is_new
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
),
runs AS (
  SELECT PlantKey, facility, generator, run_id, min(period) AS first_day, max(period) AS last_day
  FROM tagged GROUP BY ALL
),
fact AS (
  SELECT row_number() OVER (ORDER BY PlantKey, first_day, last_day)::BIGINT AS OutageKey,
         PlantKey,
         (year(first_day) * 10000 + month(first_day) * 100 + day(first_day))::BIGINT AS DateKey,
         first_day::TIMESTAMP AS OutageStartTimestamp,
         (last_day + 1)::TIMESTAMP AS OutageEndTimestamp,
         ((last_day - first_day + 1) * 24)::DOUBLE AS OutageDurationHours,
         facility || '-' || generator || '-'
           || (year(first_day) * 10000 + month(first_day) * 100 + day(first_day))::BIGINT::VARCHAR AS EIA_OutageID
  FROM runs
),
outage_view AS (
  SELECT f.OutageKey, f.EIA_OutageID, f.PlantKey, p.EIA_FacilityID, p.PlantName, p.Generator, p.UnitName,
         f.DateKey, d.Date, f.OutageStartTimestamp, f.OutageEndTimestamp, f.OutageDurationHours
  FROM fact f LEFT JOIN plants p USING (PlantKey) LEFT JOIN dates d USING (DateKey)
)
