"""Operators that turn a corpus of documents into training data for language models.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as an empty string. Rows with a null ``doc_id`` are kept and sort last.
- Each row is a separate document, even if its id or the entire row is duplicated.
- Other columns are never read by name. Output columns overwrite input columns of the same name.
- Empty input produces an empty result, and a model fitted on empty input is still usable.
- Texts are processed whole, so a task needs memory for a few MB of text or its longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
