"""plugscope: Spark jobs for an electric-vehicle charging network.

The package loads landed charging-zone feed pages, places every site with a
nearest-place join against a gazetteer, flattens the pages into station and
plug-history tables, and computes the status, availability and utilization
reports that dashboards read.  Everything runs as DataFrame / Spark SQL /
Structured Streaming plans.

Layout:
  functions/  column expressions (UTC calendar, statuses, text, geometry)
  sources/    readers and writers of landed pages and stored tables
  operators/  reusable DataFrame operators (flattening, nearest neighbour,
              majority votes, sequences, connected components)
  plans/      end-to-end jobs and reports, one function per query
  streaming/  Structured Streaming versions of the load and live reports
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions that run in Python workers (pandas UDFs, mapInPandas scans, the
# streaming state function) are shipped with their code, so executors need
# not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
