"""Spark jobs for advertising data: partner feeds, vendor file loads and quality checks.

``functions``, ``sources``, ``operators`` and ``sinks`` provide the building blocks. ``plans``
composes them into batch jobs and reports, and ``streaming`` into incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that adloom does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
