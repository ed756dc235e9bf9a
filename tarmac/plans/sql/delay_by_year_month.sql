-- Flights and total arrival delay per flight month.
WITH {typed_flights}
SELECT Year, Month, CAST(count(*) AS BIGINT) AS flights, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY Year, Month
