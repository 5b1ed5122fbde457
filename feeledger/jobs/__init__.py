"""Batch jobs that maintain stored tables and write workbooks."""
