WITH {{norm}}
SELECT DISTINCT period, facility, generator FROM norm WHERE period IS NOT NULL
