typed AS (
  SELECT
    flight_id,
    source_file,
    CAST(received_at AS TIMESTAMP) AS received_at,
    TRY_CAST(regexp_extract(Year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS Year,
    TRY_CAST(regexp_extract(Month, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS Month,
    TRY_CAST(regexp_extract(DayofMonth, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS DayofMonth,
    TRY_CAST(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS DayOfWeek,
    TRY_CAST(regexp_extract(DepTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS DepTime,
    TRY_CAST(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS CRSDepTime,
    TRY_CAST(regexp_extract(ArrTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS ArrTime,
    TRY_CAST(regexp_extract(CRSArrTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS CRSArrTime,
    UniqueCarrier,
    TRY_CAST(regexp_extract(FlightNum, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS FlightNum,
    TailNum,
    TRY_CAST(regexp_extract(ActualElapsedTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS ActualElapsedTime,
    TRY_CAST(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS CRSElapsedTime,
    TRY_CAST(regexp_extract(AirTime, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS AirTime,
    TRY_CAST(regexp_extract(ArrDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS ArrDelay,
    TRY_CAST(regexp_extract(DepDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS DepDelay,
    Origin,
    Dest,
    TRY_CAST(regexp_extract(Distance, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS Distance,
    TRY_CAST(regexp_extract(TaxiIn, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS TaxiIn,
    TRY_CAST(regexp_extract(TaxiOut, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS TaxiOut,
    TRY_CAST(regexp_extract(Cancelled, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS Cancelled,
    CancellationCode,
    TRY_CAST(regexp_extract(Diverted, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS Diverted,
    TRY_CAST(regexp_extract(CarrierDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS CarrierDelay,
    TRY_CAST(regexp_extract(WeatherDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS WeatherDelay,
    TRY_CAST(regexp_extract(NASDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS NASDelay,
    TRY_CAST(regexp_extract(SecurityDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS SecurityDelay,
    TRY_CAST(regexp_extract(LateAircraftDelay, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS LateAircraftDelay
  FROM ontime_rows)
