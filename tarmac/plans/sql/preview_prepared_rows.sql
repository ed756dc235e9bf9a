-- First fifteen prepared rows in full-row order.
WITH {typed_flights},
{prepared_flights}
SELECT flight_id, Year, Month, DayofMonth, DayOfWeek, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, OriginIndex, DestIndex, OriginVec, DestVec, CRSArrMinutes FROM prepared ORDER BY flight_id, Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST, DayOfWeek NULLS FIRST, CRSElapsedTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiOut NULLS FIRST, OriginIndex NULLS FIRST, DestIndex NULLS FIRST, OriginVec NULLS FIRST, DestVec NULLS FIRST, CRSArrMinutes NULLS FIRST LIMIT 15
