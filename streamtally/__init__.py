"""Click and weather-sensor analytics on Spark DataFrames and Structured Streaming.

``sources`` reads and writes topic dumps, service tables and keyed records;
``functions`` holds the column expressions; ``operators`` the DataFrame
transformations; ``plans`` one job per query over a folder of tables; and
``streaming`` the continuous versions of the counter, the weather job and
the serving upsert.
"""

__version__ = "0.1.0"
