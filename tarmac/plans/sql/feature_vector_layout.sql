-- Name of every slot of the feature vector.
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
        GROUP BY role, code)),
sizes AS (SELECT count(*) FILTER (WHERE role = 'origin') AS n_o, count(*) FILTER (WHERE role = 'dest') AS n_d FROM cats)
SELECT CAST(row_number() OVER (ORDER BY part, pos) - 1 AS INTEGER) AS slot, feature FROM (
  SELECT 1 AS part, 1 AS pos, 'Year' AS feature UNION ALL SELECT 1, 2, 'Month'
  UNION ALL SELECT 2, category_index, 'Origin=' || code FROM cats, sizes WHERE role = 'origin' AND category_index < n_o - 1
  UNION ALL SELECT 3, category_index, 'Dest=' || code FROM cats, sizes WHERE role = 'dest' AND category_index < n_d - 1
  UNION ALL SELECT 4, 1, 'DayofMonth' UNION ALL SELECT 4, 2, 'DayOfWeek' UNION ALL SELECT 4, 3, 'CRSArrMinutes'
  UNION ALL SELECT 4, 4, 'CRSElapsedTime' UNION ALL SELECT 4, 5, 'DepDelay' UNION ALL SELECT 4, 6, 'Distance'
  UNION ALL SELECT 4, 7, 'TaxiOut')
