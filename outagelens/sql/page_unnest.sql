WITH {{feed}}
SELECT * FROM recs
