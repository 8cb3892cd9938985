"""Area-based incident analytics on Spark.

Incident exports name a zone in free text; zone polygons and census
populations describe the zones.  The package cleans and aggregates the
incidents, computes per-capita rates and a composite index, builds
neighbour graphs, finds hotspots with global and local Moran statistics,
clusters zones, classifies their risk with a random forest and exports
rankings, summary tables and GeoJSON.  Every step is a DataFrame
operator; ``zonalytics.plans`` composes them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

# Python UDFs of this package are shipped to executors by value, so the
# package need not be installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
