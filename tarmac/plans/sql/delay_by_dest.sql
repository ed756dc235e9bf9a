-- Total arrival delay per Dest.
WITH {typed_flights}
SELECT Dest, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY Dest
