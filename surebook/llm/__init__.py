"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with at least the columns ``doc_id`` and ``text``. All operators handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- IDs may be null or duplicated. Each row is evaluated on its own text, and reports have one row per input row.
- Output columns overwrite input columns of the same name. Other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
