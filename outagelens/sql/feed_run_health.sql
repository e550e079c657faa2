WITH {{feed}},
a AS (
  SELECT run_id, count(DISTINCT page_offset) AS pages, count(*) AS attempts,
         count(*) FILTER (WHERE http_status IS NULL) AS network_errors,
         count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors
  FROM feed_responses GROUP BY run_id
),
o AS (
  SELECT run_id, count(*) FILTER (WHERE status = 'ok') AS ok_pages,
         count(*) FILTER (WHERE status = 'failed') AS failed_pages,
         count(*) FILTER (WHERE status = 'denied') AS denied_pages,
         count(*) FILTER (WHERE status = 'ok' AND data IS NULL) AS unreadable_pages
  FROM parsed GROUP BY run_id
),
n AS (SELECT run_id, count(*) AS records FROM recs GROUP BY run_id)
SELECT x.run_id,
       coalesce(pages, 0)::BIGINT AS pages, coalesce(attempts, 0)::BIGINT AS attempts,
       coalesce(network_errors, 0)::BIGINT AS network_errors, coalesce(server_errors, 0)::BIGINT AS server_errors,
       coalesce(ok_pages, 0)::BIGINT AS ok_pages, coalesce(failed_pages, 0)::BIGINT AS failed_pages,
       coalesce(denied_pages, 0)::BIGINT AS denied_pages, coalesce(unreadable_pages, 0)::BIGINT AS unreadable_pages,
       coalesce(records, 0)::BIGINT AS records
FROM extract_runs x LEFT JOIN a USING (run_id) LEFT JOIN o USING (run_id) LEFT JOIN n USING (run_id)
