"""batchprep: batch data preparation for landing-zone feeds on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   read CSV drop folders, date-foldered Parquet feeds and object stores;
* ``sinks``     write Parquet safely (overwrite, create-only, row-capped);
* ``operators`` aggregate, sample, inspect and profile a DataFrame;
* ``functions`` column expressions shared by the above (dates, paths, CSV fields);
* ``plans``     the end-to-end jobs composed from those pieces;
* ``streaming`` the same counts kept up to date as files land;
* ``ml``        a fraud classifier trained on labelled folders.

Callers own the SparkSession; nothing here stops it or exits the process.
"""

__version__ = "0.1.0"
