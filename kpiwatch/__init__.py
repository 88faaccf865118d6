"""kpiwatch: Spark-native anomaly detection for service metrics.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``kpiwatch.sources``   reading and writing KPI tables, detections, benchmark folders and
                         stored range-query responses;
* ``kpiwatch.operators`` cleaning, profiling, gridding, fluctuation features, extreme-value
                         thresholds, evaluation, monitoring queries, load-test reports and
                         shop data logic;
* ``kpiwatch.plans``     whole jobs over a folder of tables, each a function of
                         ``(spark, tables_dir)``;
* ``kpiwatch.streaming`` the same work over tables read as streams.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's code with each Python task, so executors need no install.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
