-- Flights flagged not cancelled.
WITH {typed_flights}
SELECT flight_id, UniqueCarrier, Origin, Dest, Diverted, ArrDelay, DepDelay FROM typed WHERE Cancelled = 0
