-- Departures encoded with airport encoders fitted on completed flights.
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
SELECT d.departure_id,
       CAST(coalesce(o.category_index, s.n_o) AS DOUBLE) AS OriginIndex,
       CAST(coalesce(t.category_index, s.n_d) AS DOUBLE) AS DestIndex,
       list_transform(range(CAST(s.n_o AS BIGINT)), lambda i: CASE WHEN i = o.category_index THEN 1.0 ELSE 0.0 END) AS OriginVec,
       list_transform(range(CAST(s.n_d AS BIGINT)), lambda i: CASE WHEN i = t.category_index THEN 1.0 ELSE 0.0 END) AS DestVec
FROM departures d
CROSS JOIN sizes s
LEFT JOIN cats o ON o.role = 'origin' AND o.code = d.Origin
LEFT JOIN cats t ON t.role = 'dest' AND t.code = d.Dest
