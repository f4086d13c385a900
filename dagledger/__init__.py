"""dagledger: Spark jobs over the records that interval pipelines leave behind.

The package turns JSON order documents into daily totals and reports, keeps
stored copies of pipeline folders and tables in step with their sources, and
analyses run history, task attempts, logs, heartbeats, metrics, lineage,
package manifests and stored connections. Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Layout:
  sources/    readers and writers (tables, files, logs, archives, JDBC, sinks)
  functions/  column expressions (payload validation, URIs, masks, manifests, log records)
  operators/  DataFrame -> DataFrame operators grouped by subject
  streaming/  Structured Streaming forms of the periodic jobs
  plans/      the named jobs: each reads the tables under a folder and returns a DataFrame
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas steps, archive
# readers) are shipped with the task by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
