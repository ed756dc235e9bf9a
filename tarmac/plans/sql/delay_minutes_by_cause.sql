-- Late flights and delay minutes by cause per carrier.
WITH {typed_flights}
SELECT UniqueCarrier, CAST(count(*) FILTER (WHERE ArrDelay >= 15) AS BIGINT) AS late_flights,
       CAST(sum(CarrierDelay) AS BIGINT) AS carrier_minutes, CAST(sum(WeatherDelay) AS BIGINT) AS weather_minutes,
       CAST(sum(NASDelay) AS BIGINT) AS nas_minutes, CAST(sum(SecurityDelay) AS BIGINT) AS security_minutes,
       CAST(sum(LateAircraftDelay) AS BIGINT) AS late_aircraft_minutes
FROM typed GROUP BY UniqueCarrier
