"""cadence: Spark-native analytics for music catalogs.

The package answers questions about a catalog of track listings (one row per
listing of a track under a genre) with plain DataFrame plans: column profiles,
collaboration and breakthrough analyses, genre segments and cohorts, catalog
quality checks, change-feed merges, popularity-stream analytics, graph, sketch
and learning jobs.  Every operator returns a lazy DataFrame; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
