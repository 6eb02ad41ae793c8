"""gridcube: incremental bronze / silver / gold pipelines for energy readings on Apache Spark.

The package is organised as plain functions over DataFrames:

* ``gridcube.functions``  column expressions (name and number cleaning, hash keys, periods)
* ``gridcube.operators``  DataFrame operators (quality rules, latest-row upserts, alignment, rollups)
* ``gridcube.sources``    feed tables, landing CSV files and table sinks
* ``gridcube.streaming``  Structured Streaming jobs that keep the keyed tables current
* ``gridcube.plans``      the plant and country pipelines and their reports
"""

__version__ = "0.1.0"
