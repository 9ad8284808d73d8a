"""riskfold: credit-risk feature, scoring and trip analytics jobs on Apache Spark.

The package turns raw credit-bureau pulls into a flat feature table, analyses and
imputes missing values in loan applications, builds loan features, trains and
applies a boosted-tree default model, and answers aggregate and ranking questions
over bike-share trip records.  Every job is a DataFrame plan (or an MLlib
pipeline) so that Catalyst and the cluster do the heavy lifting.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
