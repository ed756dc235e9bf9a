-- Rows per delivery file and those for a month before the file's month.
WITH {typed_flights}
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE named AND Year * 12 + Month <
            TRY_CAST(regexp_extract(source_file, '^ontime_([0-9]{4})_([0-9]{2})\.csv$', 1) AS INTEGER) * 12
            + TRY_CAST(regexp_extract(source_file, '^ontime_([0-9]{4})_([0-9]{2})\.csv$', 2) AS INTEGER)) AS BIGINT) AS late_rows
FROM (SELECT *, regexp_matches(source_file, '^ontime_([0-9]{4})_([0-9]{2})\.csv$') AS named FROM typed)
GROUP BY source_file
