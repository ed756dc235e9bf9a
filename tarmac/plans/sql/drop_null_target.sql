-- Labelled rows.
WITH {typed_flights}
SELECT flight_id, Year, Month, DayofMonth, UniqueCarrier, Origin, Dest, Cancelled, Diverted, ArrDelay, DepDelay FROM typed WHERE ArrDelay IS NOT NULL
