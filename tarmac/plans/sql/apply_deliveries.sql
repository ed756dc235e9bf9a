-- What each delivery file changed in the current flight table, files taken by name.
WITH stamps AS (
  SELECT flight_id, source_file, max(received_at) AS received_at FROM ontime_rows GROUP BY flight_id, source_file),
steps AS (
  SELECT *, max(received_at) OVER (PARTITION BY flight_id ORDER BY source_file
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM stamps),
changes AS (
  SELECT source_file, count(*) FILTER (WHERE earlier IS NULL) AS new_flights,
         count(*) FILTER (WHERE received_at >= earlier) AS replaced_flights FROM steps GROUP BY source_file),
files AS (SELECT source_file, count(*) AS n FROM ontime_rows GROUP BY source_file)
SELECT source_file, n AS rows, new_flights, replaced_flights,
       CAST(sum(new_flights) OVER (ORDER BY source_file) AS BIGINT) AS current_flights
FROM changes JOIN files USING (source_file)
