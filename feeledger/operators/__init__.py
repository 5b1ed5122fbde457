"""Generic DataFrame operators, parameterized by column name, with no payment-specific logic."""

from pyspark import cloudpickle

from feeledger.operators import packed

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(packed)
