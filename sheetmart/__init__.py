"""Turn lending reports that are published as spreadsheets into tidy, versioned tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
