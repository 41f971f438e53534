"""shoplake: an e-commerce analytics pipeline written as Spark DataFrame jobs.

Raw shop extracts (products, customers, orders, order lines, payments) are
cleaned by staging models, combined into finance, marketing and operations
marts, checked by declarative data-quality rules and described in catalog and
lineage tables.  Every operator is a plain function from DataFrames to a
DataFrame, so Catalyst plans each mart as one query.
"""

__version__ = "0.2.0"
