-- Rows with no arrival delay label.
WITH {typed_flights}
SELECT flight_id, source_file, Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, Cancelled, Diverted, ArrDelay FROM typed WHERE ArrDelay IS NULL
