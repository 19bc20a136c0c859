"""Operators that prepare a corpus for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators select
only the columns they need, so extra input columns never collide with internal ones. ``queries``
applies each operator to the warehouse tables.
"""

from pyspark import cloudpickle

import daybook

# Pickle the package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(daybook)
