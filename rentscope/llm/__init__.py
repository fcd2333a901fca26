"""Operators that turn a crawled text corpus into training data, and the queries that apply them.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and, at its
end, the query that applies it to the ``documents``, ``pages`` or ``benchmark`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that a job runs on a
# cluster whose workers don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
