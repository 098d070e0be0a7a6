"""Ready-made jobs: each function takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the three tables as Parquet: ``feed_snapshots``, ``flight_messages``
(the landed copy of the topic) and ``flight_index`` (documents already in the index).
"""
