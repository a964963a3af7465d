"""starmart: a flight-delay star schema built, checked, stored and reported on Spark.

The package turns three raw sources (flight records and two lookup lists) into a
star schema of one fact and three dimensions, audits and enforces referential
integrity, stores the result, and reports punctuality by carrier, airport and
type of day.  Every step is a DataFrame transform composed from Spark's own
functions, so Catalyst plans the scans, joins and aggregations.

Layout:
  functions/  column expressions (dates, measures, names)
  operators/  generic DataFrame operators (keys, lookups, profiles, checks, graphs)
  sources/    readers and writers (Parquet tables, CSV files, the star store, JDBC)
  plans/      the star model, reports, audits, loads and the whole batch job
  streaming/  the same loads and audits over a stream of arriving records
  catalog     one function per named job, taking (spark, source_dir)
  __main__    command line: ``python -m starmart load|run|list``
"""

__version__ = "0.1.0"
