"""Flight delay analytics on Spark.

Loads and types airline on-time delivery records, reports arrival delay by
carrier, airport, weekday, route and month, cleans and encodes the flights
into a training table, tunes five families of regression models by
cross-validation, selects the best, and scores held-out and new flights.
Every step is a DataFrame or ``pyspark.ml`` operation that runs on Spark.
"""
