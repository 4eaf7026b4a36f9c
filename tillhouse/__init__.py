"""Tillhouse: a sales data warehouse for an online shop, built on PySpark.

Data flows from the shop's database through raw tables and staging views into marts. `plans` contains the scheduled
jobs; the other packages provide their components and the downstream reports and models.
"""

__version__ = "0.1.0"
