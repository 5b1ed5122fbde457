"""Readers and writers: Parquet tables, XLSX workbooks and relational databases."""

from pyspark import cloudpickle

from feeledger.sources import task_files, xlsx_parts

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(task_files)
cloudpickle.register_pickle_by_value(xlsx_parts)
