"""Composed jobs: the click-model run, log audits, published-model
evaluation and sketches.  Functions named after a job take a Spark session
and the folder holding the parquet tables and return a DataFrame."""
