-- Rows lost or damaged at each cleaning stage.
WITH {typed_flights},
p AS (
  SELECT (Year IS NULL OR Month IS NULL OR DayofMonth IS NULL OR DayOfWeek IS NULL OR (CRSArrTime IS NULL OR CRSArrTime < 0) OR CRSElapsedTime IS NULL OR DepDelay IS NULL OR Distance IS NULL OR TaxiOut IS NULL) AS m
  FROM typed
  WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL)
SELECT 'raw_rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM typed
UNION ALL SELECT 'no_label', count(*) FILTER (WHERE ArrDelay IS NULL) FROM typed
UNION ALL SELECT 'not_diverted', count(*) FILTER (WHERE Diverted = 0) FROM typed
UNION ALL SELECT 'kept_after_flags', count(*) FILTER (WHERE Diverted = 0 AND Cancelled = 0) FROM typed
UNION ALL SELECT 'completed_no_label', count(*) FILTER (WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NULL) FROM typed
UNION ALL SELECT 'prepared', count(*) FROM p
UNION ALL SELECT 'missing_feature', count(*) FILTER (WHERE m) FROM p
UNION ALL SELECT 'trainable', count(*) FILTER (WHERE NOT m) FROM p
UNION ALL SELECT 'repeated_ids', coalesce(sum(k) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) AS k FROM typed GROUP BY flight_id)
