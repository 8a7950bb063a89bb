"""Spark-native warehouse analytics for a distributor of perishable goods.

The library turns a messy accounting export into a checked star schema and
serves sales-margin, delivery and storage-cost metrics, vector search over
products, and batch jobs that screen, audit and score analytical queries.
Every operator is a function from DataFrames to DataFrames (or Columns), so
Catalyst plans the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
