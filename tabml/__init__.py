"""tabml: feature engineering and classical machine learning on Spark DataFrames.

Functions that run inside Python tasks (grouped-map and pandas UDF helpers) are
pickled by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
