-- The prepared table as the text its CSV export reads back as.
WITH {typed_flights},
{prepared_flights}
SELECT CAST(flight_id AS VARCHAR) AS flight_id, CAST(Year AS VARCHAR) AS Year, CAST(Month AS VARCHAR) AS Month, CAST(DayofMonth AS VARCHAR) AS DayofMonth, CAST(DayOfWeek AS VARCHAR) AS DayOfWeek, CAST(CRSElapsedTime AS VARCHAR) AS CRSElapsedTime, CAST(ArrDelay AS VARCHAR) AS ArrDelay, CAST(DepDelay AS VARCHAR) AS DepDelay, CAST(Origin AS VARCHAR) AS Origin, CAST(Dest AS VARCHAR) AS Dest, CAST(Distance AS VARCHAR) AS Distance, CAST(TaxiOut AS VARCHAR) AS TaxiOut, CAST(OriginIndex AS VARCHAR) AS OriginIndex, CAST(DestIndex AS VARCHAR) AS DestIndex, to_json(OriginVec) AS OriginVec, to_json(DestVec) AS DestVec, CAST(CRSArrMinutes AS VARCHAR) AS CRSArrMinutes FROM prepared
