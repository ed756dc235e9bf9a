-- Typed rows without the nine columns known only after landing.
WITH {typed_flights}
SELECT * EXCLUDE (ArrTime, ActualElapsedTime, AirTime, TaxiIn, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay) FROM typed
