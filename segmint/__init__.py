"""segmint: customer segmentation on Spark.

Reads customer tables (uploaded CSV lines, typed customer measures, or
purchase histories), validates and cleans them, standardises four measures
(age, spend, recency, frequency), clusters them with k-means and reports
segment profiles, chart tables, scores and run records as DataFrames.
"""

MEASURES = ("age", "spend", "recency", "frequency")

__all__ = ["MEASURES"]
