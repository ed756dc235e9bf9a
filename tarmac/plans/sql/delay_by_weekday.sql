-- Total arrival delay per DayOfWeek.
WITH {typed_flights}
SELECT DayOfWeek, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY DayOfWeek
