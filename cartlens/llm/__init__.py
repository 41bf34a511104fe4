"""Operators for preparing text corpora and conversations for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks receive this code with the job, so only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
