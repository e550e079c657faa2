WITH {{norm}}, {{model}}
SELECT * FROM dates
