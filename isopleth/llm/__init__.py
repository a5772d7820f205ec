"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. ``queries`` applies each one to a directory of tables.

All operators identify documents the same way. Rows with the same ``doc_id`` and ``text`` are one
document and get one result. Rows with the same id but different text are separate documents, and
null ids sort last. Columns that an operator does not read pass through unchanged, unless an output
column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
