"""Text preprocessing for language-model training: filtering, deduplication, mixing and sharding.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. Operators that
return their input rows preserve extra columns, and an output column replaces any input column with
the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
