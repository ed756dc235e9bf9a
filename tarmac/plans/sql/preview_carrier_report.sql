-- The twelve carriers with the largest total arrival delay.
WITH {typed_flights}
SELECT CAST(row_number() OVER (ORDER BY total_arr_delay DESC NULLS LAST, UniqueCarrier ASC NULLS LAST) AS INTEGER) AS rank, UniqueCarrier, total_arr_delay
FROM (SELECT UniqueCarrier, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY UniqueCarrier)
ORDER BY rank LIMIT 12
