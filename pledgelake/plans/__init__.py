"""Batch jobs and reports. Each takes DataFrames, plus a warehouse if it writes tables."""
