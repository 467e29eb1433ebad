"""martwright: load a star-schema order warehouse from several sources and keep a customer report current.

Built on Spark DataFrames: the load merges four differently shaped order systems into customer,
craftsman and product dimensions and an order fact table with stable surrogate keys; the report
gives each customer's monthly spend, platform revenue, order statuses, median completion time and
favourite category and craftsman, and is maintained incrementally after each load.
"""

__version__ = "0.1.0"
