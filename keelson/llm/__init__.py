"""Preparing text corpora for language-model training: de-duplication, decontamination, scans, filters, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Executors then need no copy of this package: functions that run there travel whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
