"""basketry: order-data cleaning and market-basket analytics on Spark.

The package turns raw grocery-delivery exports (customers, orders, products and
order lines, with money and dates still as text) into clean "silver" tables, an
order-line fact, headline KPIs, monthly revenue trends, completeness reports and
pairwise association rules. Every operator takes and returns lazy Spark
DataFrames, so Catalyst plans the whole job and nothing is collected to the
driver.
"""

__version__ = "0.1.0"
