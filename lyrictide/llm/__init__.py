"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenisation.

Every operator takes a DataFrame with ``doc_id`` and ``text``. ``documents`` describes their shared
conventions, and ``queries`` applies each with its production parameters.
"""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
