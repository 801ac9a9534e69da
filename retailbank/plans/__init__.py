"""Whole jobs: read the bank's tables from a folder and run operators on them.

Every ``run_*`` function takes ``(spark, folder)``, where ``folder`` holds
``bank_customers.parquet``, ``bank_transactions.parquet`` and
``landing_lines.parquet``, and returns a DataFrame.
"""
