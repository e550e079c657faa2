WITH {{feed}}
SELECT * FROM recs WHERE period IS NOT NULL AND facility IS NOT NULL AND generator IS NOT NULL
