"""Retail-bank customer analytics on Apache Spark.

The package loads a customer extract and a transaction feed into a star
schema (``dim_date``, ``dim_category``, ``dim_customer``,
``fact_transaction``) and computes the bank's customer reports from it:
recency / frequency / monetary (RFM) segments, cohort retention, churn
status, loan cross-sell targets, monthly and category spending, and data
profiles.  Every function takes and returns Spark DataFrames; the work
runs on the cluster and only small, bounded results ever reach the driver.

Sub-packages:

``functions``  column expressions: labels, calendar arithmetic, exact ratios
``sources``    readers and writers: feed tables, delivered CSV lines, CSV export,
               warehouse tables on disk
``operators``  DataFrame operators: warehouse build, reports, profiling
``plans``      whole jobs that read tables from a folder and run operators
``streaming``  Structured Streaming versions of the load and two reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
