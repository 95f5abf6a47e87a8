"""Spark jobs that reconcile a wine seller's catalogue with its web shop and compute revenue.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, writers and named tables), ``plans`` (jobs
and the monthly run) and ``streaming`` (stream ingestion).
"""
