"""LLM training corpus preparation: filtering, deduplication, mixing, formatting and packing.

The rest of the library does not import this package. Its operators take and return DataFrames;
`bursar.llm.jobs` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
