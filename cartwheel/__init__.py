"""cartwheel: daily e-commerce event analytics on Spark.

Loads nested daily analytics event exports into a day-partitioned raw table,
cleans them into a staging view, and builds revenue, customer, session and
product marts, quality checks, reports and streaming rollups, all as Spark
DataFrame plans.
"""

__version__ = "0.1.0"
