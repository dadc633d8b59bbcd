"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents (integer ``doc_id`` and ``text``) or web pages (``url``
and ``html``). ``queries`` applies each operator to a directory of corpus tables. Nothing else in
the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
