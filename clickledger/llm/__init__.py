"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``.
Both are nullable, duplicate rows are allowed, and other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
