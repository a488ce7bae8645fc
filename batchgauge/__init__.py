"""Batch quality and process capability analysis for extrusion lines, built on Spark."""

import sys

from pyspark import cloudpickle

from batchgauge.settings import (
    RelativeLimits,
    ReportSettings,
    ResumeSettings,
    TieredLimits,
)

__all__ = ["RelativeLimits", "ReportSettings", "ResumeSettings", "TieredLimits"]

# Pickle executor-side Python functions by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
