-- Scheduled arrival in minutes since midnight.
WITH {typed_flights}
SELECT flight_id, CASE WHEN CRSArrTime >= 0 THEN CAST(CRSArrTime // 100 * 60 + CRSArrTime % 100 AS INTEGER) END AS CRSArrMinutes FROM typed
