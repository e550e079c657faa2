WITH {{feed}},
p AS (SELECT run_id, count(*) AS pages FROM kept_pages GROUP BY run_id),
c AS (
  SELECT run_id, count(*) AS collected,
         count(*) FILTER (WHERE period IS NULL OR facility IS NULL OR generator IS NULL) AS dropped
  FROM capped GROUP BY run_id
)
SELECT x.run_id, coalesce(p.pages, 0)::BIGINT AS pages, coalesce(c.collected, 0)::BIGINT AS collected,
       coalesce(c.dropped, 0)::BIGINT AS dropped,
       (coalesce(c.collected, 0) - coalesce(c.dropped, 0))::BIGINT AS kept,
       coalesce(f.failed, false) AS failed
FROM extract_runs x LEFT JOIN p USING (run_id) LEFT JOIN c USING (run_id) LEFT JOIN failures f USING (run_id)
