"""Document preprocessing operators for language model training corpora.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless noted otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicate rows are preserved.
- Other columns pass through, but are overwritten if they share a name with an output column.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
