-- Mean delay per carrier next to the mean of all flights on its routes.
WITH {typed_flights},
labelled AS (SELECT * FROM typed WHERE ArrDelay IS NOT NULL),
routes AS (SELECT *, avg(ArrDelay) OVER (PARTITION BY Origin, Dest) AS route_mean FROM labelled)
SELECT UniqueCarrier, count(*) AS flights, avg(ArrDelay) AS mean_delay, avg(route_mean) AS route_mean_delay
FROM routes GROUP BY UniqueCarrier
