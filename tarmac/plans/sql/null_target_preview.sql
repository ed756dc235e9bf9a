-- First twenty unlabelled rows by flight_id, source_file.
WITH {typed_flights}
SELECT flight_id, source_file, Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, Cancelled, Diverted, ArrDelay FROM typed WHERE ArrDelay IS NULL ORDER BY flight_id, source_file LIMIT 20
