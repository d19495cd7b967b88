"""Bike-share trip analytics on Spark.

Landed monthly trip files are cleaned and enriched into a clean trip table,
reduced to one row of monthly KPIs per month, and unfolded into dashboard
tables. Every step is a DataFrame transform of native Spark expressions
working on all months at once; see README.md for the job list.
"""
