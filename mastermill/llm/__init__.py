"""Operators that turn raw pages and documents into training data for language models.

They expect the column names of the corpus tables (``doc_id``, ``text``, ``page_id``, ``url``,
``html``, ``vec_id``, ``embedding``). Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
