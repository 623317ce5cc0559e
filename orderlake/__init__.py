"""orderlake: online-retail analytics on Spark.

Raw order lines, customers and products (as landed from a source API) are
cleaned, de-duplicated and turned into order, customer, revenue and churn
tables, with metrics, reports, data-quality checks, incremental refresh and
streaming maintenance on top.  Every operator is a DataFrame -> DataFrame
function, so a whole job compiles into Catalyst plans that Spark partitions,
shuffles and spills on its own.
"""

__version__ = "0.1.0"
