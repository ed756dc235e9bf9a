-- Flights and total arrival delay per route.
WITH {typed_flights}
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY Origin, Dest
