-- Every feed field typed: 24 lenient ints, five codes as given.
WITH {typed_flights}
SELECT * FROM typed
