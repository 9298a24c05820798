"""loadcurve: electricity demand and weather time series on Spark.

The package turns publisher files into canonical half-hour demand and hourly
weather rows, validates and loads them idempotently, resolves the preliminary
daily track against the corrected monthly track at read time, and computes
load-curve analytics (profiles, peaks, ramps, exceedance, correlation) over
many supply areas at once.

Layout:
    functions  column expressions shared by every operator (time grain, text, numbers)
    sources    readers for stored tables and landed raw files
    operators  DataFrame -> DataFrame building blocks
    plans      ready-made jobs taking (spark, folder) and returning a DataFrame
    streaming  the incremental daily capture job
"""

__version__ = "0.1.0"
