"""Tables read since the last run, and lag differences over keys that are cut into ranges."""

import random

from pyspark.sql import functions as F

from gridcube.operators.analytics import lag_difference, spread_lag_difference
from gridcube.sources.batches import append_batch, compact, process_new_batches, read_batches, replace_batches


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def values(df):
    return sorted(row.n for row in df.collect())


def test_a_job_reads_each_batch_once_also_after_compaction(spark, tmp_path):
    path, results, read = str(tmp_path / "table"), str(tmp_path / "results"), []

    def work(rows):
        read.append(values(rows))
        return rows.agg(F.sum("n").alias("n"))

    append_batch(numbers(spark, 1, 2), path)
    append_batch(numbers(spark, 3), path)
    assert values(process_new_batches(spark, path, results, work)) == [6]
    append_batch(numbers(spark, 4), path)
    compact(spark, path)
    append_batch(numbers(spark, 5).withColumn("note", F.lit("new")), path)
    assert values(process_new_batches(spark, path, results, work)) == [6, 9]
    process_new_batches(spark, path, results, work)
    compact(spark, path)
    process_new_batches(spark, path, results, work)
    assert read == [[1, 2, 3], [4, 5]]
    assert values(read_batches(spark, path)) == [1, 2, 3, 4, 5]
    assert read_batches(spark, path, after=3) is None


def test_a_stopped_job_takes_up_its_batches_again(spark, tmp_path):
    path, results = str(tmp_path / "table"), str(tmp_path / "results")
    append_batch(numbers(spark, 1), path)
    # made up for the test: a result without the mark of a finished write
    numbers(spark, 99).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{results}/until=0")
    append_batch(numbers(spark, 2), path)
    assert values(process_new_batches(spark, path, results, lambda rows: rows)) == [1, 2]


def test_a_replaced_table_is_new_as_a_whole(spark, tmp_path):
    path, results = str(tmp_path / "table"), str(tmp_path / "results")
    append_batch(numbers(spark, 1, 2, 3), path)
    process_new_batches(spark, path, results, lambda rows: rows)
    replace_batches(read_batches(spark, path).where("n > 1"), path)
    append_batch(numbers(spark, 7), path)
    assert values(process_new_batches(spark, path, results, lambda rows: rows)) == [2, 3, 7]


def test_spread_lag_equals_the_plain_one_and_cuts_a_hot_key(spark):
    chance = random.Random(4)
    rows = [(chance.choice(["hot"] * 8 + ["a", "b", None]), i, chance.choice([None, 1.0, 2.5, 4.0]), i % 3)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at int, v double, w int").repartition(5)
    columns = {"dv": "v", "dw": "w"}
    plain = lag_difference(df, ["k"], ["at"], columns)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one range
    spark.conf.set(merging, "false")
    try:
        ranges = df.repartitionByRange("k", "at").where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
        spread = spread_lag_difference(df, ["k"], ["at"], columns)
        assert spread.columns == [*df.columns, "dv", "dw"]
        assert spread.exceptAll(plain).isEmpty() and plain.exceptAll(spread).isEmpty()
    finally:
        spark.conf.unset(merging)
    assert ranges > 3
    assert spread_lag_difference(df.limit(0), ["k"], ["at"], columns).isEmpty()
