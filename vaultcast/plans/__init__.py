"""Whole jobs composed from the operators, and ready-to-run reports.

``vaultcast.plans.queries`` exposes every report as a function of a Spark
session and a data folder; ``vaultcast.plans.jobs`` holds the jobs that write
tables (vault load, marts, forecast, segmentation, validation, the nightly
refresh).
"""
