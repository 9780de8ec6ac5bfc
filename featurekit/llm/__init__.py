"""Turn a table of documents into training data for a language model.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, under these rules:

- NULL text is treated as an empty string. Text is never truncated.
- Rows with a NULL id are dropped. Rows are deduplicated by id, keeping the maximum ``text``.
- Other columns are ignored regardless of name, unless the operator documents otherwise.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
