"""Word statistics and live team-mention rankings on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the small amount of task-side Python by value so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
