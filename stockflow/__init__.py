"""stockflow: inventory, order and production analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Tables are read
once into a :class:`stockflow.sources.tables.Tables` bundle; reports, plans
and postings are lazy DataFrames that Catalyst optimises as a whole.
"""

from stockflow.settings import Settings

__all__ = ["Settings"]
