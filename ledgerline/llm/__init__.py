"""Jobs that prepare text and vectors for training language models.

Nothing outside this package imports it. Each module holds one operator that
takes and returns DataFrames; :mod:`ledgerline.llm.jobs` applies them to the
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that call them, so the
# executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
