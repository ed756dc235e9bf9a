-- The four delay reports in one table.
WITH {typed_flights}
SELECT 'carrier' AS dimension, UniqueCarrier, CAST(NULL AS VARCHAR) AS Origin, CAST(NULL AS VARCHAR) AS Dest, CAST(NULL AS INTEGER) AS DayOfWeek, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY UniqueCarrier
UNION ALL SELECT 'origin', NULL, Origin, NULL, NULL, CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY Origin
UNION ALL SELECT 'dest', NULL, NULL, Dest, NULL, CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY Dest
UNION ALL SELECT 'weekday', NULL, NULL, NULL, DayOfWeek, CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY DayOfWeek
