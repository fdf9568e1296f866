"""LLM training data preparation: filtering, deduplication, scoring, mixing and tokenisation.

The operators take a DataFrame of *documents*: an integer ``doc_id``, a string ``text`` and any
extra columns. Unless documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Null and duplicate ``doc_id`` values are allowed, and every row gets its own result. Where
  ordering matters, nulls sort last.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect a result. Operators that pass them through overwrite any whose names
  collide with their output columns.

``jobs`` applies the operators to stored tables. No other part of the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
