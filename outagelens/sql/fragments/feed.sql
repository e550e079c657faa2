attempts AS (
  SELECT r.*, r.attempt <= x.max_retries AS counted
  FROM feed_responses r JOIN extract_runs x USING (run_id)
),
landed_raw AS (
  SELECT run_id, page_offset, max(page_length) AS page_length,
         min(attempt) FILTER (WHERE counted AND http_status IN (401, 403)) AS d,
         min(attempt) FILTER (WHERE counted AND http_status = 200) AS o,
         count(*) FILTER (WHERE counted) AS c,
         arg_min(body, attempt) FILTER (WHERE counted AND http_status = 200) AS b
  FROM attempts GROUP BY run_id, page_offset
),
landed AS (
  SELECT run_id, page_offset, page_length,
         CASE WHEN d IS NOT NULL AND (o IS NULL OR d < o) THEN 'denied'
              WHEN o IS NOT NULL THEN 'ok' ELSE 'failed' END AS status,
         CASE WHEN d IS NOT NULL AND (o IS NULL OR d < o) THEN d
              WHEN o IS NOT NULL THEN o ELSE c END::BIGINT AS attempts,
         CASE WHEN d IS NOT NULL AND (o IS NULL OR d < o) THEN NULL
              WHEN o IS NOT NULL THEN b END AS body
  FROM landed_raw
),
parsed AS (
  SELECT *,
         CASE WHEN status = 'ok' AND json_valid(body)
                   AND json_type(body, '$.response.data') = 'ARRAY'
              THEN json_extract(body, '$.response.data') END AS data
  FROM landed
),
recs AS (
  SELECT p.run_id, p.page_offset, e.key::BIGINT AS pos, p.page_offset + e.key::BIGINT AS seq,
         e.value ->> 'period' AS period, e.value ->> 'facility' AS facility,
         e.value ->> 'facilityName' AS facilityName, e.value ->> 'generator' AS generator,
         TRY_CAST(e.value ->> 'capacity' AS DOUBLE) AS capacity,
         TRY_CAST(e.value ->> 'outage' AS DOUBLE) AS outage,
         TRY_CAST(e.value ->> 'percentOutage' AS DOUBLE) AS percentOutage,
         e.value ->> 'outageType' AS outageType
  FROM parsed p, json_each(p.data) e
  WHERE p.data IS NOT NULL
),
stops AS (
  SELECT run_id, page_offset, page_length, status,
         CASE WHEN data IS NULL THEN 0 ELSE json_array_length(data) END::BIGINT AS records,
         CASE WHEN status = 'denied' THEN 'denied'
              WHEN status = 'failed' THEN 'failed'
              WHEN data IS NULL THEN 'unreadable'
              WHEN json_array_length(data) = 0 THEN 'empty'
              WHEN json_array_length(data) < page_length THEN 'short' END AS reason
  FROM parsed
),
first_stop AS (
  SELECT run_id, min(page_offset) AS stop FROM stops WHERE reason IS NOT NULL GROUP BY run_id
),
kept_pages AS (
  SELECT s.*, coalesce(s.page_offset = f.stop, false) AS is_stop
  FROM stops s LEFT JOIN first_stop f USING (run_id)
  WHERE f.stop IS NULL OR s.page_offset <= f.stop
),
kept AS (
  SELECT r.* FROM recs r JOIN kept_pages k USING (run_id, page_offset)
),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY run_id ORDER BY page_offset, pos) AS rank FROM kept k
),
capped AS (
  SELECT r.* FROM ranked r JOIN extract_runs x USING (run_id)
  WHERE x.max_records <= 0 OR r.rank <= x.max_records
),
incoming AS (
  SELECT run_id, page_offset, pos, seq,
         CASE
           WHEN regexp_full_match(period, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*')
             THEN try_strptime(trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d')::DATE
           WHEN regexp_full_match(period, '\s*[0-9]{4}-[0-9]{2}\s*')
             THEN try_strptime(trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || '-01', '%Y-%m-%d')::DATE
         END AS period,
         facility, facilityName, generator, capacity, outage, percentOutage, outageType
  FROM kept
),
incoming_ok AS (SELECT * FROM incoming WHERE period IS NOT NULL),
failures AS (
  SELECT run_id,
         bool_or(status = 'denied' OR (is_stop AND status = 'failed')) AS failed
  FROM kept_pages GROUP BY run_id
)
