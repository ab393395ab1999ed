"""Customer product-quality tier reports by US Census area, built on Spark DataFrames.

Customers are placed in a Bronze, Silver or Gold tier by the best warranted product
available to them, overall and per product model, and the counts are rolled up the
Census hierarchy (block, block group, tract, county, state) and attached to each
area's baseline attributes.
"""

__version__ = "0.1.0"
