WITH {{norm}}
SELECT generator AS Generator, 'Unit ' || generator AS UnitName
FROM norm
