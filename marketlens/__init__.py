"""marketlens: audit, clean and report on online-marketplace tables with Spark.

The library works on four tables (orders, order items, products, sellers).
Every operator takes and returns Spark DataFrames and is built from Spark's
own expressions, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
