"""roadwatch: a Spark-native road-traffic and weather warehouse.

The package loads hourly traffic counts and a free-text weather log into a
star schema (facts plus weather, authority, calendar and vehicle-type
dimensions) and answers analyses over it.  Every operator is a DataFrame
transformation built from Spark's own functions, so Catalyst plans it and
the work scales with the cluster.

Layout:

* ``functions``  column expressions (keys, hashes, timestamp parsing)
* ``sources``    readers for the raw inputs and the ORC warehouse
* ``operators``  reusable DataFrame -> DataFrame steps (parsing, temporal
  matching, unpivot, star joins, shares)
* ``plans``      the named jobs and analyses, each ``fn(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
