"""cairn: tables, time series, text, geodata, audio and images from raw records to evaluated
models, as Spark DataFrame jobs."""

import sys

try:
    from pyspark import cloudpickle as _cp

    # Ship this package's code with Python UDFs by value, so executors need not have it installed.
    _cp.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
