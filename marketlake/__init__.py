"""marketlake: market-feed analytics on Spark.

Raw venue frames become typed ticks and one-minute candles, stored as Parquet
histories partitioned by symbol and date.  On top of them sit daily reports,
sliding indicators (moving averages, volatility, RSI), extreme-move flags,
and the monitoring layer: counter rates, histogram quantiles, dashboard
panels and alert rules over tables of scraped metric samples.
"""

__version__ = "0.1.0"
