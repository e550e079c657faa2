WITH {{norm}}, {{latest}},
span AS (SELECT min(period) AS lo, max(period) AS hi FROM latest),
years AS (
  SELECT DISTINCT year(period)::BIGINT AS y,
         (least(hi, make_date(year(period), 12, 31)) - greatest(lo, make_date(year(period), 1, 1)) + 1)::BIGINT AS days
  FROM latest, span
),
units AS (SELECT facility, generator, arg_max(capacity, period) FILTER (WHERE capacity IS NOT NULL) AS mw FROM latest GROUP BY ALL),
per_year AS (
  SELECT facility, generator, y, days, mw, count(l.period)::BIGINT AS n,
         (count(l.period) - count(outage))::BIGINT AS unknown, coalesce(sum(outage), 0) AS lost
  FROM units CROSS JOIN years
  LEFT JOIN (SELECT *, year(period)::BIGINT AS y FROM latest) l USING (facility, generator, y)
  GROUP BY ALL
)
SELECT facility, generator, y AS "Year", days, n AS outage_days, unknown AS unknown_days, mw AS capacity_mw,
       CASE WHEN mw <> 0 AND days > unknown THEN lost / (mw * (days - unknown)) END AS lost_share
FROM per_year
