-- Delay reports over prepared rows.
WITH {typed_flights},
{prepared_flights}
SELECT 'origin' AS dimension, Origin AS value, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay, CAST(count(*) AS BIGINT) AS flights FROM prepared GROUP BY Origin
UNION ALL SELECT 'dest', Dest, CAST(sum(ArrDelay) AS BIGINT), CAST(count(*) AS BIGINT) FROM prepared GROUP BY Dest
UNION ALL SELECT 'weekday', CAST(DayOfWeek AS VARCHAR), CAST(sum(ArrDelay) AS BIGINT), CAST(count(*) AS BIGINT) FROM prepared GROUP BY DayOfWeek
