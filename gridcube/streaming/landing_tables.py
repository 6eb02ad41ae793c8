"""Landing folders as tables that grow with their files, kept current by a stream.

Below ``root`` each micro-batch adds, under its own number:

    rows/<table>/_batch=N   the lines of one folder, each header column as text
    columns/_batch=N        per folder and column: spelling, first file, first value, and the first value of
                            each type's kind that could not be read so
    files/_batch=N          per file: its folder and number of rows

A batch that is replayed after a stop replaces what it left behind, so every line is stored once. The schema
of a folder follows from ``columns``: a name first seen in a later file is a new column, NULL in older rows, and
a column's type is the narrowest that reads all its values. As rows are kept as text and typed when read, neither
ever touches a stored file, and text such as '007' survives when a column turns out not to hold numbers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.sources.landing import TYPE_CANDIDATES, folder_of, lines, read_as
from gridcube.sources.landing_tables import SEMICOLON_PATH, is_named, quote_name, quote_text, table_name
from gridcube.sources.tables import path_exists

FILE = "struct<modification_date: timestamp, file_path: string>"
COLUMNS = (f"folder string, key string, name string, seen {FILE}, filled {FILE}, "
           + ", ".join(f"not_{kind} {FILE}" for kind in TYPE_CANDIDATES) + ", _batch int")
FILES = f"folder string, file {FILE}, rows long, _batch int"
LINEAGE = "_surplus array<string>, _file_time timestamp, _file_path string, _resource string, _batch int"


class GrowingColumn(NamedTuple):
    name: str
    key: str
    data_type: str


def _parsed(files: DataFrame) -> DataFrame:
    semicolons = F.col("file_path").rlike(SEMICOLON_PATH)
    both = lines(files.where(semicolons), quoted=False).unionByName(lines(files.where(~semicolons), quoted=True))
    return both.where("line_number = 1 OR line <> ''").select(
        folder_of(F.col("file_path")).alias("folder"), F.struct("modification_date", "file_path").alias("file"),
        "line_number", "header", F.transform("header", F.lower).alias("names"), "fields")


def _columns(parsed: DataFrame) -> DataFrame:
    """Per folder and column: where it, its first value and the first value that is not of each type stand.

    Everything is a minimum over files, so it is reduced within each task and doesn't depend on the batches.
    """
    cells = parsed.select("folder", "file", "line_number", "names", "fields",
                          F.posexplode("header").alias("position", "name")).where(is_named(F.col("position")))
    value = F.when(F.col("line_number") > 1, F.nullif(F.get("fields", F.col("position")), F.lit("")))
    cells = cells.select("folder", F.lower("name").alias("key"), "name", "file", "position", value.alias("value"))
    return cells.groupBy("folder", "key").agg(
        F.min_by("name", F.struct("file", "position")).alias("name"), F.min("file").alias("seen"),
        F.min(F.when(F.col("value").isNotNull(), F.col("file"))).alias("filled"),
        *[F.min(F.when(F.col("value").isNotNull() & read_as(kind, F.col("value")).isNull(), F.col("file")))
          .alias(f"not_{kind}") for kind in TYPE_CANDIDATES])


def _store_batch(files: DataFrame, root: str, number: int) -> None:
    parsed = _parsed(files).persist()
    found = _columns(parsed).persist()
    names: dict[str, list[str]] = {}
    for row in found.select("folder", "key").collect():  # as many as the headers have names
        names.setdefault(row.folder, []).append(row.key)
    unnamed = F.filter("fields", lambda field, i: ~is_named(i) & (field != ""))
    for folder, keys in names.items():
        values = [F.nullif(F.get("fields", F.array_position("names", F.lit(key)).cast("int") - 1), F.lit("")).alias(key)
                  for key in sorted(keys)]
        parsed.where((F.col("folder") == folder) & (F.col("line_number") > 1)).select(
            *values, F.when(F.size(unnamed) > 0, unnamed).alias("_surplus"), F.col("file.modification_date").alias("_file_time"),
            F.col("file.file_path").alias("_file_path"),
            F.nullif(F.regexp_extract("file.file_path", SEMICOLON_PATH, 1), F.lit("")).alias("_resource")) \
            .write.mode("overwrite").parquet(f"{root}/rows/{table_name(folder)}/_batch={number}")
    parsed.groupBy("folder", "file").agg(F.count_if(F.col("line_number") > 1).alias("rows")) \
        .write.mode("overwrite").parquet(f"{root}/files/_batch={number}")
    found.write.mode("overwrite").parquet(f"{root}/columns/_batch={number}")
    found.unpersist()
    parsed.unpersist()


def run_landing_stream(files_stream: DataFrame, root: str, checkpoint_dir: str) -> None:
    """Add the files that have arrived on ``files_stream`` (file_path, modification_date, content) to their tables, then stop."""
    def store(batch: DataFrame, number: int) -> None:
        _store_batch(batch, root, number)

    files_stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start().awaitTermination()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A part of the stored state; empty before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _known_columns(spark: SparkSession, root: str) -> DataFrame:
    """The facts of ``columns`` over all batches."""
    return _read(spark, f"{root}/columns", COLUMNS).groupBy("folder", "key").agg(
        F.min_by("name", "seen").alias("name"),
        *[F.min(c).alias(c) for c in ("seen", "filled", *(f"not_{kind}" for kind in TYPE_CANDIDATES))])


def _type_after(file: Column) -> Column:
    """The type of a column once ``file`` and all earlier files are in: 'void' as long as it has no value."""
    chosen = F.lit("string")
    for kind in reversed(TYPE_CANDIDATES):
        failed = F.col(f"not_{kind}")
        chosen = F.when(failed.isNull() | (failed > file), F.lit(kind)).otherwise(chosen)
    return F.when(F.col("filled").isNull() | (F.col("filled") > file), F.lit("void")).otherwise(chosen)


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each type that each column has had: ``folder, column_name, data_type, since_file, rows_before``.

    Files count in the order of their modification time and path, however they arrived. ``rows_before`` are the rows that
    the folder's earlier files hold.
    """
    events = F.array_compact(F.array("seen", "filled", *(f"not_{kind}" for kind in TYPE_CANDIDATES)))
    changes = _known_columns(spark, root).withColumn("file", F.explode(F.array_distinct(events))) \
        .groupBy("folder", F.col("name").alias("column_name"), _type_after(F.col("file")).alias("data_type")) \
        .agg(F.min("file").alias("since"))
    files = _read(spark, f"{root}/files", FILES).groupBy("folder", "file").agg(F.max("rows").alias("rows"))
    starts = changes.select("folder", "since").distinct()
    earlier = starts.join(files, "folder").groupBy("folder", "since").agg(
        F.coalesce(F.sum(F.when(F.col("file") < F.col("since"), F.col("rows"))), F.lit(0)).alias("rows_before"))
    return changes.join(earlier, ["folder", "since"]).select(
        "folder", "column_name", "data_type", F.col("since.file_path").alias("since_file"), "rows_before")


def growing_columns(spark: SparkSession, root: str) -> dict[str, list[GrowingColumn]]:
    """The present columns of each folder, in the order in which files brought them."""
    known = _known_columns(spark, root)
    last = F.struct(F.lit("9999-12-31").cast("timestamp").alias("modification_date"), F.lit("").alias("file_path"))
    out: dict[str, list[GrowingColumn]] = {}
    for row in known.select("folder", "name", "key", _type_after(last).alias("type")).orderBy(known.folder, known.seen, "name").collect():
        out.setdefault(row.folder, []).append(GrowingColumn(row["name"], row.key, row.type.replace("void", "string")))
    return out


def define_landing_views(spark: SparkSession, root: str, database: str) -> dict[str, str]:
    """Define a view per folder over its stored rows, with the columns and types known by now.

    Returns folder and view name. Only definitions change; call it after the stream has run.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {quote_text(f'{root}/database')}")
    last = _read(spark, f"{root}/columns", COLUMNS).agg(F.max("_batch")).first()[0]
    views = {}
    for folder, columns in growing_columns(spark, root).items():
        name = table_name(folder)
        text, view = f"{quote_name(database)}.{name}_text", f"{quote_name(database)}.{name}"
        schema = ", ".join(f"{quote_name(c.key)} STRING" for c in columns)
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"DROP TABLE IF EXISTS {text}")  # the definition alone: its files are external
        spark.sql(f"CREATE TABLE {text} ({schema}, {LINEAGE}) USING parquet PARTITIONED BY (_batch) "
                  f"LOCATION {quote_text(f'{root}/rows/{name}')} COMMENT {quote_text('Text of the files in ' + folder)}")
        spark.sql(f"MSCK REPAIR TABLE {text}")
        typed = ", ".join(f"{_typed(c)} AS {quote_name(c.name)}" for c in columns)
        spark.sql(f"CREATE VIEW {view} COMMENT {quote_text('Rows of the files in ' + folder)} TBLPROPERTIES ('layer' = 'bronze') "
                  f"AS SELECT {typed}, _surplus, _file_time, _file_path, _resource FROM {text} "
                  f"WHERE _batch <= {last}")  # a later one is unfinished
        views[folder] = view
    return views


def _typed(column: GrowingColumn) -> str:
    """SQL of a stored text as its column's type; all its values are known to read so."""
    text = quote_name(column.key)
    if column.data_type == "timestamp":
        return f"to_timestamp({text}, 'yyyy-MM-dd HH:mm:ss')"
    return f"CAST({text} AS {column.data_type})"
