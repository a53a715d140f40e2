"""fidelis: retail loyalty-programme analytics on Spark.

From a member master and a table of purchase receipts, the jobs clean and join
the data, compare KPIs across reporting periods, measure how often customers
return, estimate their lifetime value and group them into segments with
k-means. Every operator is a function from DataFrames to DataFrames built on
Spark SQL and MLlib.
"""

__version__ = "0.1.0"
