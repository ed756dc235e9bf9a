-- The prepared training table.
WITH {typed_flights},
{prepared_flights}
SELECT flight_id, Year, Month, DayofMonth, DayOfWeek, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, OriginIndex, DestIndex, OriginVec, DestVec, CRSArrMinutes FROM prepared
