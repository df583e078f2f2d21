"""matchlake: football match-event analytics on Spark.

Flattens fetched API responses and scraped feed files of matches, lineups,
shots and player ages, cleans them into typed trusted tables, models them as
a Parquet star schema and answers shot-quality questions over it, all as
Spark DataFrame jobs.
"""
