-- Distance in kilometres.
WITH {typed_flights}
SELECT flight_id, Distance * CAST(1.60934 AS DOUBLE) AS Distance FROM typed
