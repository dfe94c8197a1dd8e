"""Trade-transaction analytics on Spark.

Loads delivered semicolon-delimited trade records, cleans them under each
report's own admission rules, and computes counts, means, value ranges,
sorted maxima and related statistics as DataFrame jobs.
"""

__version__ = "0.1.0"
