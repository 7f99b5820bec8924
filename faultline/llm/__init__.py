"""Prepare LLM training data from a text corpus: filter, deduplicate, score, tokenize and pack.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column; :mod:`faultline.llm.documents`
defines what counts as a document. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
