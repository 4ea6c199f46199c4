"""prognos: daily monitoring of restaurant sales forecasts on Apache Spark.

The library turns an operational snapshot of sales, versioned forecasts, manual
overrides and opening hours into monitoring reports. Every report is a lazy
DataFrame built from Spark's own operators and covers all sites in one plan.
"""

__version__ = "0.4.0"
