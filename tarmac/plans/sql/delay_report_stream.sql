-- Final state of the streamed delay reports.
WITH {typed_flights}
SELECT 'carrier' AS dimension, UniqueCarrier AS value, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY UniqueCarrier
UNION ALL SELECT 'origin', Origin, CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY Origin
UNION ALL SELECT 'dest', Dest, CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY Dest
UNION ALL SELECT 'weekday', CAST(DayOfWeek AS VARCHAR), CAST(sum(ArrDelay) AS BIGINT) FROM typed GROUP BY DayOfWeek
