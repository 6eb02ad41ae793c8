"""Keep the country dimension and the production fact current incrementally.

The dimension job streams the entity names of the five feeds, keeps each digit-free match key
the first time it is seen (the set of seen keys lives in the checkpoint's state store) and
appends it through the exactly-once file sink: a key is stored once across all runs and feeds.

The fact job streams the stored dimension and the three production feeds and joins them as
streams. Every row waits in the join state for its partners, so a combination whose last
partner arrives in a later run is emitted then, once. Country data is small and does not
grow with the plant data, so the state is kept without a watermark, which would drop late
partners.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions import match_key, sha1_key
from gridcube.plans.country import DIMENSION_DDL, DIMENSION_RULES, FACT_PRODUCTION_DDL, FACT_RULES, PRODUCTION_PARTS
from gridcube.operators.quality import conform


# State lives on the disks of the executors, so it may outgrow their memory; each batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(df: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        # a query keeps the settings it was first started with
        query = (df.writeStream.format("parquet")
                 .option("path", out_dir)
                 .option("checkpointLocation", checkpoint_dir)
                 .outputMode("append")
                 .trigger(availableNow=True)
                 .start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()


def run_dimension_stream(feed_streams: list[DataFrame], dim_dir: str, checkpoint_dir: str) -> None:
    """Append every new digit-free entity key of the feeds to the dimension, then stop."""
    keys = reduce(DataFrame.unionByName, [s.select(match_key("Entity").alias("entity")) for s in feed_streams])
    rules = " AND ".join(f"({p})" for p in DIMENSION_RULES.values())
    new_keys = keys.where(rules).dropDuplicates(["entity"])
    _run(conform(new_keys.select(sha1_key("entity").alias("hash_key"), "entity"), DIMENSION_DDL),
         dim_dir, checkpoint_dir)


def run_production_fact_stream(dim_stream: DataFrame, feed_streams: dict[str, DataFrame], fact_dir: str,
                               checkpoint_dir: str) -> None:
    """Join the dimension stream with the solar-capacity, production and renewable-share streams
    and append each new combination once, then stop."""
    joined = dim_stream
    for i, (feed, measures) in enumerate(PRODUCTION_PARTS):
        side = feed_streams[feed].select(match_key("Entity").alias(f"_e{i}"), F.col("Year").alias(f"_y{i}"),
                                         *[F.col(m).alias(m.lower()) for m in measures])
        if i == 0:
            joined = joined.join(side, F.col("entity") == F.col("_e0")).withColumnRenamed("_y0", "year")
        else:
            joined = joined.join(side, (F.col("entity") == F.col(f"_e{i}")) & (F.col("year") == F.col(f"_y{i}")))
    out = joined.withColumn("diff_hash", sha1_key("entity", "year"))
    out = out.where(" AND ".join(f"({p})" for p in FACT_RULES.values()))
    _run(conform(out, FACT_PRODUCTION_DDL), fact_dir, checkpoint_dir)


def dimension_stream_source(spark: SparkSession, dim_dir: str) -> DataFrame:
    """The stored dimension read as a stream of appended keys."""
    return spark.readStream.schema(DIMENSION_DDL.replace(" NOT NULL", "")).parquet(dim_dir)
