-- The typed flight table: every delivered row, typed.
WITH {typed_flights}
SELECT * FROM typed
