"""cropspark: crop monitoring and yield analytics as Spark DataFrame jobs.

Optical, radar and weather pixel tables are reduced to gap-filled daily
series per field site, rolled up by month and year, joined to county corn
yields and explained with least-squares models and correlations.  Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["config", "schemas"]
