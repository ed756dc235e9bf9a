-- Every prepared column but label and names as inputs.
WITH {typed_flights},
{prepared_flights}
SELECT flight_id, ArrDelay, list_concat([CAST(Year AS DOUBLE), CAST(Month AS DOUBLE), CAST(DayofMonth AS DOUBLE), CAST(DayOfWeek AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE), CAST(DepDelay AS DOUBLE), Distance, CAST(TaxiOut AS DOUBLE), OriginIndex, DestIndex], OriginVec, DestVec, [CAST(CRSArrMinutes AS DOUBLE)]) AS features FROM prepared WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL AND CRSArrMinutes IS NOT NULL AND CRSElapsedTime IS NOT NULL AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL
