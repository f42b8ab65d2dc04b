"""tallyflow: keyed event, sensor-reading and text-stream analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a batch table or on a Structured
Streaming source where the semantics allow it.  Sub-packages:

* ``functions``  -- column expressions with JVM text and number semantics
* ``sources``    -- tables, line files, topics and sockets
* ``operators``  -- parsing, tokens, running aggregates, windows, routing
* ``sinks``      -- folder tables, JDBC, search index bulk, topics
* ``streaming``  -- stateful stream operators and restartable stream jobs
* ``plans``      -- ready-made jobs over the message, reading and text tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers on a cluster need not have this package installed: functions
# from it that run inside tasks (user folds, state functions, partition hooks)
# are shipped with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
