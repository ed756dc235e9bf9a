-- Unlabelled rows and all rows.
WITH {typed_flights}
SELECT CAST(count(*) FILTER (WHERE ArrDelay IS NULL) AS BIGINT) AS null_labels, CAST(count(*) AS BIGINT) AS total_rows FROM typed
