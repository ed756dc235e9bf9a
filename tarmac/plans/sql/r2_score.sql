-- R² of departure delay as a stand-in prediction of arrival delay.
WITH {typed_flights},
{prepared_flights}
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN var_pop(ArrDelay) > 0
            THEN 1 - sum((ArrDelay - DepDelay) * (ArrDelay - DepDelay)) / (var_pop(ArrDelay) * count(*)) END AS r2
FROM prepared WHERE DepDelay IS NOT NULL
