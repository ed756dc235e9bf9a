-- Airport codes numbered by frequency among completed flights.
WITH {typed_flights},
kept AS (
  SELECT * FROM typed
  WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL
    AND Origin IS NOT NULL AND Dest IS NOT NULL),
cats AS (
  SELECT role, code, flights,
         CAST(row_number() OVER (PARTITION BY role ORDER BY flights DESC, code) - 1 AS INTEGER) AS category_index
  FROM (SELECT role, code, count(*) AS flights
        FROM (SELECT 'origin' AS role, Origin AS code FROM kept
              UNION ALL SELECT 'dest', Dest FROM kept)
        GROUP BY role, code))
SELECT role, code, CAST(flights AS BIGINT) AS flights, category_index FROM cats
