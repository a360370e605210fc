"""storefold: commerce analytics on Spark.

Cleans replicated ERP, web-shop and accounting tables, unifies customers, products and
sales across those systems, and builds facts, dimensions, reports, audits and
data-quality checks as plain DataFrame functions.
"""

__version__ = "0.1.0"
