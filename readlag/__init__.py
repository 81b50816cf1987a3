"""readlag: reading-log analytics on Spark.

The library turns a raw shelf log (who shelved, started and finished which
book, and when) and a raw book catalog into clean typed tables, text
features, per-user history similarity, model-ready splits and error
reports for models that predict how long a reader waits before starting a
book.  Every operator is a plain function from DataFrames to a DataFrame,
so jobs compose with ``DataFrame.transform`` and let Catalyst plan them.
"""

__version__ = "0.2.0"
