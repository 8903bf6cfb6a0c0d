"""Distributed analytics on Spark: web logs, catalog linkage, ratings, regression, clicks and PCA.

Every job takes and returns Spark DataFrames. Raw text tables are parsed with Spark SQL
expressions, aggregated with Catalyst-planned shuffles, and only bounded results (scalars,
weight vectors, small matrices) ever reach the Spark driver.
"""

__version__ = "0.1.0"
