"""Preparation of text corpora for training language models.

Each module holds one operation over plain DataFrames (``documents``,
``pages``, ``benchmark``); :mod:`mercato.llm.queries` applies them to the
tables of a folder. Python that runs inside tasks travels with the job, so
executors need PySpark and the named libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
