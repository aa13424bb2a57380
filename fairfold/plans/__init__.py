"""Batch jobs over the input tables.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write output
also take ``output_dir``; see :mod:`fairfold.sources.results` for its layout. Where a job can be expressed in
plain SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and the tests compare the two.
"""
