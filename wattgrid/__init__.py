"""Feature engineering for hourly energy readings and gridded weather on Spark.

The package is organised as

* ``sources``   -- declared schemas, readers and writers for the input tables;
* ``functions`` -- column expressions (calendar, weather units, safe maths);
* ``operators`` -- generic DataFrame -> DataFrame building blocks
  (spines, gap filling, donor fills, grid packing, target transforms ...);
* ``plans``     -- the jobs built from them, one function per job taking
  ``(spark, data_dir)``;
* ``streaming`` -- Structured Streaming versions of the ingest and feature jobs.
"""

from wattgrid.session import work_dir

__all__ = ["work_dir"]
