WITH {{feed}},
all_incoming AS (
  SELECT run_id, seq,
         CASE
           WHEN regexp_full_match(period, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*')
             THEN try_strptime(trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d')::DATE
           WHEN regexp_full_match(period, '\s*[0-9]{4}-[0-9]{2}\s*')
             THEN try_strptime(trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) || '-01', '%Y-%m-%d')::DATE
         END AS period,
         facility, facilityName, generator, capacity, outage, percentOutage, outageType
  FROM recs
)
SELECT * FROM all_incoming WHERE period IS NOT NULL
