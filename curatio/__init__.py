"""curatio: Spark-native curation and analysis of tabular, time-series and text datasets.

The package is organised by role:

* ``sources``   – reading stored tables, landed API pages and CSV files; writing exports and manifests.
* ``functions`` – scalar ``Column`` builders (parsing, label mapping, text cleaning, word features).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (profiling, statistics, time series,
  ranking, deduplication, text statistics, semantic clustering).
* ``plans``     – the named jobs of each dataset (gauge readings, library loans, game dialogue,
  rare-word lexicon), each a function of ``(spark, folder)`` that returns a ``DataFrame``.
* ``streaming`` – the incremental refresh that consumes landed pages as a stream.
"""

__version__ = "0.1.0"
