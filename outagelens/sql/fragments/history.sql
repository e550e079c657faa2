hist_keys AS (
  SELECT DISTINCT period, facility, generator FROM norm WHERE period IS NOT NULL
),
first_page AS (
  SELECT run_id, period, facility, generator, min(page_offset) AS fp
  FROM incoming_ok WHERE facility IS NOT NULL AND generator IS NOT NULL
  GROUP BY ALL
),
fresh AS (
  SELECT i.* FROM incoming_ok i
  LEFT JOIN first_page f USING (run_id, period, facility, generator)
  WHERE NOT EXISTS (
          SELECT 1 FROM hist_keys h
          WHERE h.period = i.period AND h.facility = i.facility AND h.generator = i.generator)
    AND (f.fp IS NULL OR i.page_offset = f.fp)
),
hwm AS (SELECT max(period) AS m FROM norm),
page_newest AS (
  SELECT run_id, page_offset, max(period) AS newest FROM incoming_ok GROUP BY ALL
),
stop_pages AS (
  SELECT p.run_id, min(p.page_offset) AS stop_offset
  FROM page_newest p, hwm
  WHERE p.newest <= hwm.m
    AND NOT EXISTS (SELECT 1 FROM fresh f WHERE f.run_id = p.run_id AND f.page_offset = p.page_offset)
  GROUP BY p.run_id
)
