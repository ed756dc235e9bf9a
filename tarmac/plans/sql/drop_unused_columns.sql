-- Cleaned rows without identifying and schedule columns.
WITH {typed_flights}
SELECT flight_id, Year, Month, DayofMonth, DayOfWeek, CRSArrTime, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut FROM typed WHERE Diverted = 0 AND Cancelled = 0
