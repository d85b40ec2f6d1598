"""ordermart: order analytics for an online marketplace, written as Spark DataFrame jobs.

Raw feeds (orders, customers, lines, payments, reviews, products, sellers, places and
category names) become a star schema -- a calendar, customer, product, seller and place
dimension, an order fact and a line fact -- and a set of reports built on them: monthly
sales, guarded month-over-month growth, delivery performance, customer value, payment
mix, data quality, approximate dashboards, streaming upkeep of the facts and simple
learned models.

Every operator is a function from DataFrames to a DataFrame (or from Columns to a
Column), so Catalyst sees one declarative plan and the same code runs on a laptop or a
cluster.  Job functions named ``*_job(spark, source_dir)`` read the raw tables of a folder,
run one report and return its DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, mapInPandas steps) are shipped by
# value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
