"""orderlake: retail order analytics on Spark.

The library turns a raw order-line feed into a small star schema (customer and
product dimensions, order and order-line facts), keeps three summary marts,
checks data quality and answers filtered business questions (KPIs, breakdowns,
leaderboards, period comparisons). Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
