"""estela: change-data analytics on Spark.

Turns logs of database inserts, updates and deletes into current-state
tables, and builds sales, ticket and budget reports, data-quality
scorecards, row-level security filters and threshold alerts on top of them.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.

Layout:

- ``specs``: one declarative description per replicated table.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``sources``: readers and writers (Parquet logs, topics, CSV, JDBC).
- ``streaming``: Structured Streaming jobs over change topics.
- ``plans``: ready-made jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
