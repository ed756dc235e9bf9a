"""DataFrame-to-DataFrame operators and ``pyspark.ml`` stages of the delay jobs."""
