-- Total arrival delay per Origin.
WITH {typed_flights}
SELECT Origin, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY Origin
