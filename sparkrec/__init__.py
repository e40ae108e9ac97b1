"""sparkrec: catalog analytics and recommendations as Spark DataFrame jobs.

The library cleans and profiles a media catalog with its user ratings, ranks
titles by weighted popularity, recommends by content similarity, nearest
neighbours and matrix factorisation, clusters titles by their labels, and
evaluates those models.  Every operator takes and returns DataFrames; the jobs
in :mod:`sparkrec.plans` read the raw tables from a folder and compose them.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (the NumPy block kernels)
# are shipped with the task by value, so executors need no installed copy of
# the package; NumPy, pandas and PySpark are the only imports they need.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
