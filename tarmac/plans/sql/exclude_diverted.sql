-- Flights flagged not diverted.
WITH {typed_flights}
SELECT flight_id, UniqueCarrier, Origin, Dest, Cancelled, Diverted, ArrDelay FROM typed WHERE Diverted = 0
