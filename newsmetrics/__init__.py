"""Daily epidemic metrics joined with the travel news of the same day, on Spark.

The package rolls raw observations up to one row per country and day, unnests
monthly JSON article archives, tags the articles that mention a watched
country and a travel topic, and attaches each day's latest articles to that
day's figures.  Every step is a function from DataFrames to a DataFrame; the
``plans`` package stores results as schema-checked catalog tables and the
``streaming`` package keeps them current from streams.
"""

from newsmetrics.config import MetricsParams, NewsParams, ResultParams, TableNames

__all__ = ["MetricsParams", "NewsParams", "ResultParams", "TableNames"]
