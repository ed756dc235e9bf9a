-- The latest delivered row per flight; the reported columns, in order, break exact ties.
WITH {typed_flights}
SELECT flight_id, source_file, received_at, Year, Month, DayofMonth, UniqueCarrier, Origin, Dest, Cancelled, Diverted, ArrDelay, DepDelay
FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, source_file DESC, Year DESC NULLS LAST, Month DESC NULLS LAST, DayofMonth DESC NULLS LAST, UniqueCarrier DESC NULLS LAST, Origin DESC NULLS LAST, Dest DESC NULLS LAST, Cancelled DESC NULLS LAST, Diverted DESC NULLS LAST, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST) AS rn FROM typed)
WHERE rn = 1
