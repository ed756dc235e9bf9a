-- Total arrival delay per UniqueCarrier.
WITH {typed_flights}
SELECT UniqueCarrier, CAST(sum(ArrDelay) AS BIGINT) AS total_arr_delay FROM typed GROUP BY UniqueCarrier
