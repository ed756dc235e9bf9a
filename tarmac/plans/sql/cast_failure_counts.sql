-- Per number field: rows with text present, and those whose text does not type.
SELECT 'Year' AS column_name, CAST(count(*) FILTER (WHERE (Year IS NOT NULL AND trim(Year) <> '' AND trim(Year) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (Year IS NOT NULL AND trim(Year) <> '' AND trim(Year) <> 'NA') AND TRY_CAST(regexp_extract(Year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'Month' AS column_name, CAST(count(*) FILTER (WHERE (Month IS NOT NULL AND trim(Month) <> '' AND trim(Month) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (Month IS NOT NULL AND trim(Month) <> '' AND trim(Month) <> 'NA') AND TRY_CAST(regexp_extract(Month, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'DayofMonth' AS column_name, CAST(count(*) FILTER (WHERE (DayofMonth IS NOT NULL AND trim(DayofMonth) <> '' AND trim(DayofMonth) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (DayofMonth IS NOT NULL AND trim(DayofMonth) <> '' AND trim(DayofMonth) <> 'NA') AND TRY_CAST(regexp_extract(DayofMonth, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'DayOfWeek' AS column_name, CAST(count(*) FILTER (WHERE (DayOfWeek IS NOT NULL AND trim(DayOfWeek) <> '' AND trim(DayOfWeek) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (DayOfWeek IS NOT NULL AND trim(DayOfWeek) <> '' AND trim(DayOfWeek) <> 'NA') AND TRY_CAST(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'DepTime' AS column_name, CAST(count(*) FILTER (WHERE (DepTime IS NOT NULL AND trim(DepTime) <> '' AND trim(DepTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (DepTime IS NOT NULL AND trim(DepTime) <> '' AND trim(DepTime) <> 'NA') AND TRY_CAST(regexp_extract(DepTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'CRSDepTime' AS column_name, CAST(count(*) FILTER (WHERE (CRSDepTime IS NOT NULL AND trim(CRSDepTime) <> '' AND trim(CRSDepTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (CRSDepTime IS NOT NULL AND trim(CRSDepTime) <> '' AND trim(CRSDepTime) <> 'NA') AND TRY_CAST(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'ArrTime' AS column_name, CAST(count(*) FILTER (WHERE (ArrTime IS NOT NULL AND trim(ArrTime) <> '' AND trim(ArrTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (ArrTime IS NOT NULL AND trim(ArrTime) <> '' AND trim(ArrTime) <> 'NA') AND TRY_CAST(regexp_extract(ArrTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'CRSArrTime' AS column_name, CAST(count(*) FILTER (WHERE (CRSArrTime IS NOT NULL AND trim(CRSArrTime) <> '' AND trim(CRSArrTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (CRSArrTime IS NOT NULL AND trim(CRSArrTime) <> '' AND trim(CRSArrTime) <> 'NA') AND TRY_CAST(regexp_extract(CRSArrTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'FlightNum' AS column_name, CAST(count(*) FILTER (WHERE (FlightNum IS NOT NULL AND trim(FlightNum) <> '' AND trim(FlightNum) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (FlightNum IS NOT NULL AND trim(FlightNum) <> '' AND trim(FlightNum) <> 'NA') AND TRY_CAST(regexp_extract(FlightNum, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'ActualElapsedTime' AS column_name, CAST(count(*) FILTER (WHERE (ActualElapsedTime IS NOT NULL AND trim(ActualElapsedTime) <> '' AND trim(ActualElapsedTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (ActualElapsedTime IS NOT NULL AND trim(ActualElapsedTime) <> '' AND trim(ActualElapsedTime) <> 'NA') AND TRY_CAST(regexp_extract(ActualElapsedTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'CRSElapsedTime' AS column_name, CAST(count(*) FILTER (WHERE (CRSElapsedTime IS NOT NULL AND trim(CRSElapsedTime) <> '' AND trim(CRSElapsedTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (CRSElapsedTime IS NOT NULL AND trim(CRSElapsedTime) <> '' AND trim(CRSElapsedTime) <> 'NA') AND TRY_CAST(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'AirTime' AS column_name, CAST(count(*) FILTER (WHERE (AirTime IS NOT NULL AND trim(AirTime) <> '' AND trim(AirTime) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (AirTime IS NOT NULL AND trim(AirTime) <> '' AND trim(AirTime) <> 'NA') AND TRY_CAST(regexp_extract(AirTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'ArrDelay' AS column_name, CAST(count(*) FILTER (WHERE (ArrDelay IS NOT NULL AND trim(ArrDelay) <> '' AND trim(ArrDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (ArrDelay IS NOT NULL AND trim(ArrDelay) <> '' AND trim(ArrDelay) <> 'NA') AND TRY_CAST(regexp_extract(ArrDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'DepDelay' AS column_name, CAST(count(*) FILTER (WHERE (DepDelay IS NOT NULL AND trim(DepDelay) <> '' AND trim(DepDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (DepDelay IS NOT NULL AND trim(DepDelay) <> '' AND trim(DepDelay) <> 'NA') AND TRY_CAST(regexp_extract(DepDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'Distance' AS column_name, CAST(count(*) FILTER (WHERE (Distance IS NOT NULL AND trim(Distance) <> '' AND trim(Distance) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (Distance IS NOT NULL AND trim(Distance) <> '' AND trim(Distance) <> 'NA') AND TRY_CAST(regexp_extract(Distance, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'TaxiIn' AS column_name, CAST(count(*) FILTER (WHERE (TaxiIn IS NOT NULL AND trim(TaxiIn) <> '' AND trim(TaxiIn) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (TaxiIn IS NOT NULL AND trim(TaxiIn) <> '' AND trim(TaxiIn) <> 'NA') AND TRY_CAST(regexp_extract(TaxiIn, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'TaxiOut' AS column_name, CAST(count(*) FILTER (WHERE (TaxiOut IS NOT NULL AND trim(TaxiOut) <> '' AND trim(TaxiOut) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (TaxiOut IS NOT NULL AND trim(TaxiOut) <> '' AND trim(TaxiOut) <> 'NA') AND TRY_CAST(regexp_extract(TaxiOut, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'Cancelled' AS column_name, CAST(count(*) FILTER (WHERE (Cancelled IS NOT NULL AND trim(Cancelled) <> '' AND trim(Cancelled) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (Cancelled IS NOT NULL AND trim(Cancelled) <> '' AND trim(Cancelled) <> 'NA') AND TRY_CAST(regexp_extract(Cancelled, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'Diverted' AS column_name, CAST(count(*) FILTER (WHERE (Diverted IS NOT NULL AND trim(Diverted) <> '' AND trim(Diverted) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (Diverted IS NOT NULL AND trim(Diverted) <> '' AND trim(Diverted) <> 'NA') AND TRY_CAST(regexp_extract(Diverted, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'CarrierDelay' AS column_name, CAST(count(*) FILTER (WHERE (CarrierDelay IS NOT NULL AND trim(CarrierDelay) <> '' AND trim(CarrierDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (CarrierDelay IS NOT NULL AND trim(CarrierDelay) <> '' AND trim(CarrierDelay) <> 'NA') AND TRY_CAST(regexp_extract(CarrierDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'WeatherDelay' AS column_name, CAST(count(*) FILTER (WHERE (WeatherDelay IS NOT NULL AND trim(WeatherDelay) <> '' AND trim(WeatherDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (WeatherDelay IS NOT NULL AND trim(WeatherDelay) <> '' AND trim(WeatherDelay) <> 'NA') AND TRY_CAST(regexp_extract(WeatherDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'NASDelay' AS column_name, CAST(count(*) FILTER (WHERE (NASDelay IS NOT NULL AND trim(NASDelay) <> '' AND trim(NASDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (NASDelay IS NOT NULL AND trim(NASDelay) <> '' AND trim(NASDelay) <> 'NA') AND TRY_CAST(regexp_extract(NASDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'SecurityDelay' AS column_name, CAST(count(*) FILTER (WHERE (SecurityDelay IS NOT NULL AND trim(SecurityDelay) <> '' AND trim(SecurityDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (SecurityDelay IS NOT NULL AND trim(SecurityDelay) <> '' AND trim(SecurityDelay) <> 'NA') AND TRY_CAST(regexp_extract(SecurityDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
UNION ALL
SELECT 'LateAircraftDelay' AS column_name, CAST(count(*) FILTER (WHERE (LateAircraftDelay IS NOT NULL AND trim(LateAircraftDelay) <> '' AND trim(LateAircraftDelay) <> 'NA')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE (LateAircraftDelay IS NOT NULL AND trim(LateAircraftDelay) <> '' AND trim(LateAircraftDelay) <> 'NA') AND TRY_CAST(regexp_extract(LateAircraftDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS BIGINT) AS failed
FROM ontime_rows
