"""tripcast: a Spark-native analytics engine for monthly taxi-trip records.

It conforms and cleans monthly trip files, enriches trips with zones, a calendar and
hourly weather, draws reproducible route-stratified samples, builds point-in-time route
history over several horizons, and trains and backtests trip-duration models month by
month. Every step is a DataFrame transformation or a Spark ML stage.

Layout:
  sources/    readers for raw trip files, zones, weather documents, holidays, run records
  functions/  column expressions (code decoding, time features, flags, ratios)
  operators/  DataFrame -> DataFrame steps (cleaning, joins, history, sampling, encoding)
  plans/      jobs that read a folder of landed tables and write or return results
  streaming/  the continuous trip-file cleaner
"""

__version__ = "0.1.0"
