"""salesrecon: consolidate and reconcile retail sales feeds on Apache Spark.

Three source systems (web orders, store till scans, loyalty sign-ups) land as
all-text tables or CSV deliveries. The jobs in this package type them, find the
store scans that record an online pickup order a second time, publish one
deduplicated sales table and a customer dimension, and guard both with data
checks. Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans the whole job.

The few Python helpers that run inside tasks (CSV splitting of delivered
files, stateful stream steps) are pickled by value, so executors need no copy
of this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
