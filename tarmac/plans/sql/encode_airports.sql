-- Completed flights with their airport encodings.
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
sizes AS (SELECT count(*) FILTER (WHERE role = 'origin') AS n_o, count(*) FILTER (WHERE role = 'dest') AS n_d FROM cats),
enc AS (
  SELECT k.*,
         CAST(o.category_index AS DOUBLE) AS OriginIndex,
         CAST(d.category_index AS DOUBLE) AS DestIndex,
         list_transform(range(CAST(s.n_o - 1 AS BIGINT)), lambda i: CASE WHEN i = o.category_index THEN 1.0 ELSE 0.0 END) AS OriginVec,
         list_transform(range(CAST(s.n_d - 1 AS BIGINT)), lambda i: CASE WHEN i = d.category_index THEN 1.0 ELSE 0.0 END) AS DestVec
  FROM kept k
  JOIN cats o ON o.role = 'origin' AND o.code = k.Origin
  JOIN cats d ON d.role = 'dest' AND d.code = k.Dest
  CROSS JOIN sizes s)
SELECT flight_id, Origin, Dest, ArrDelay, OriginIndex, DestIndex, OriginVec, DestVec FROM enc
