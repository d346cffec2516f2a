"""lookback: purchase-stage analytics on Spark.

Turns daily trailing-window activity profiles of site members into
model-ready feature matrices, attaches survey or rule-based stage labels,
profiles and rebalances the data, compares classifiers and clustering, and
scores and publishes stages in batch or as a stream.  Every operator is a
``DataFrame -> DataFrame`` function or a ``pyspark.ml`` stage.
"""

__version__ = "0.1.0"
