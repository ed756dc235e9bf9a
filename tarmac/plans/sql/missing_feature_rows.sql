-- Prepared rows with a missing model input.
WITH {typed_flights},
{prepared_flights}
SELECT flight_id, substr(CASE WHEN Year IS NULL THEN ',Year' ELSE '' END || CASE WHEN Month IS NULL THEN ',Month' ELSE '' END || CASE WHEN DayofMonth IS NULL THEN ',DayofMonth' ELSE '' END || CASE WHEN DayOfWeek IS NULL THEN ',DayOfWeek' ELSE '' END || CASE WHEN CRSArrMinutes IS NULL THEN ',CRSArrMinutes' ELSE '' END || CASE WHEN CRSElapsedTime IS NULL THEN ',CRSElapsedTime' ELSE '' END || CASE WHEN DepDelay IS NULL THEN ',DepDelay' ELSE '' END || CASE WHEN Distance IS NULL THEN ',Distance' ELSE '' END || CASE WHEN TaxiOut IS NULL THEN ',TaxiOut' ELSE '' END, 2) AS missing FROM prepared WHERE Year IS NULL OR Month IS NULL OR DayofMonth IS NULL OR DayOfWeek IS NULL OR CRSArrMinutes IS NULL OR CRSElapsedTime IS NULL OR DepDelay IS NULL OR Distance IS NULL OR TaxiOut IS NULL
