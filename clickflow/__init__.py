"""clickflow: clickstream funnel analytics on Apache Spark.

Reads an event store (a table or a stream of user events) and computes
purchase-funnel reports -- sessions per stage, drop-offs between stages,
conversion by device and traffic source, order and revenue metrics -- as
lazy DataFrame transformations built from Spark's own functions.
"""

__version__ = "0.1.0"
