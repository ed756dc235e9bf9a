-- Flights and total arrival delay per carrier and flight month.
WITH {typed_flights}
SELECT UniqueCarrier, Year, Month, CAST(count(*) AS BIGINT) AS flights, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY UniqueCarrier, Year, Month
