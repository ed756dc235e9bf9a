-- Rows whose fields contradict each other, with the reasons in a fixed order.
WITH {typed_flights},
clocks AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS flown,
         CASE WHEN DepTime >= 0 THEN DepTime // 100 * 60 + DepTime % 100 END AS dep,
         CASE WHEN CRSDepTime >= 0 THEN CRSDepTime // 100 * 60 + CRSDepTime % 100 END AS crs_dep,
         CASE WHEN ArrTime >= 0 THEN ArrTime // 100 * 60 + ArrTime % 100 END AS arr,
         CASE WHEN CRSArrTime >= 0 THEN CRSArrTime // 100 * 60 + CRSArrTime % 100 END AS crs_arr
  FROM typed)
SELECT * FROM (
  SELECT flight_id, source_file, received_at, concat_ws(',',
    CASE WHEN Year + Month::BIGINT + DayofMonth IS NOT NULL AND (flown IS NULL OR isodow(flown) <> DayOfWeek) THEN 'date' END,
    CASE WHEN (dep::BIGINT - crs_dep - DepDelay) % 1440 <> 0 THEN 'departure' END,
    CASE WHEN (arr::BIGINT - crs_arr - ArrDelay) % 1440 <> 0 THEN 'arrival' END,
    CASE WHEN TaxiOut::BIGINT + AirTime + TaxiIn <> ActualElapsedTime THEN 'elapsed' END,
    CASE WHEN CarrierDelay::BIGINT + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay <> ArrDelay THEN 'causes' END,
    CASE WHEN (Cancelled = 1 OR Diverted = 1) AND ArrDelay IS NOT NULL THEN 'not_landed' END) AS reasons
  FROM clocks)
WHERE reasons <> ''
