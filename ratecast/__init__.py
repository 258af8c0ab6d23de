"""Analysis and prediction of movie ratings on Apache Spark.

``functions``  column expressions
``sources``    readers, schemas and output tables
``operators``  DataFrame transformations: splits, models, scores, summaries
``plans``      batch jobs that read and write directories
``streaming``  streaming jobs
``queries``    predefined queries over a directory of input tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
