"""Batch jobs that take a warehouse and source paths, and write output tables.

Every job is safe to rerun, including after a failure.
"""
