"""Landing CSV files: reading them, parsing them by header name, and checking their shape.

A landing file is one row ``(file_path, modification_date, content)``: the whole text of the
file. ``read_landing_folder`` and ``landing_folder_stream`` produce such rows from a folder;
a table with the same three columns works as well. Files too long for one row or one task are read by
``read_landing_lines``, one row per line; every function here takes either form. Parsing is done with built-in
expressions only: the text is split into lines, line 1 is the header, and every field is
bound to its column **by header name**, so files whose headers are reordered, extended or
shortened all land in the same columns. A byte-order mark and CR line ends are ignored.

Plant files are ';'-separated; country files are ','-separated with '"' quoting. A quoted
field may contain the separator but not a line break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from gridcube.sources.tables import stored

FILES_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("modification_date", TimestampType()),
    StructField("content", StringType()),
])

# Folders of the plant feeds: <resource>/<feed folder>/<file>.
PLANT_PATH = r"/(solar|eolic)/(real|reducciones|coor)/[^/]*$"
PLANT_FEED_OF_FOLDER = {"real": "real", "reducciones": "reductions", "coor": "coordinated"}

# Folders of the country feeds and the measures each may carry.
COUNTRY_FOLDERS = ["hydropower_consumption", "renewable_energy_consumption", "installed_solar",
                   "modern_renewable_prod", "share_electricity_renewable"]
COUNTRY_MEASURES = ["Electricity_from_hydro", "Geo_Biomass_Other", "Solar_Generation", "Wind_Generation",
                    "Hydro_Generation", "Solar_Capacity", "Electricity_from_wind", "Electricity_from_solar",
                    "Other_renewables_including_bioenergy", "Renewables"]

PLANT_BRONZE_COLUMNS = ["Nombre", "Fecha", "Hora", "valor", "Barra", "feed", "resource", "modification_date",
                        "file_path"]
COUNTRY_BRONZE_COLUMNS = ["feed", "Entity", "Code", "Year", *COUNTRY_MEASURES, "Source_note", "modification_date",
                          "file_path"]

# Split on a comma that is followed by an even number of quotes up to the end of the line,
# i.e. a comma outside quoted text.
QUOTED_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of every file below ``path`` (a folder or glob) as one row per file."""
    return _files(spark.read.format("text").option("wholetext", True).load(path))


def landing_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          max_file_age: str = "36500d") -> DataFrame:
    """Streaming read of new files below ``path`` (a folder or glob), oldest first, one row per file.

    Late files count whatever their modification time: Spark's file source would skip files more
    than ``max_file_age`` older than the newest one seen, so by default that is a century.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _files(reader.load(path))


def read_landing_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Batch read of every file below ``path``, one row per line: a long file is shared out over many tasks.

    Returns ``file_path, modification_date, line_number, line, header_line``. The lines are first stored as
    read, since the order of lines is known only within a split. Each split then gets its file's header and the number of lines before
    it by a join on file and split; both come from one small row per split.
    """
    text = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modification_date"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line")), "landing_lines")
    in_file = Window.partitionBy("file_path").orderBy("_split")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = text.groupBy("file_path", "_split").agg(
        F.count("*").alias("n"), F.min("_id").alias("_first"), F.min_by("line", "_id").alias("line")).select(
        "file_path", "_split", "_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        F.first("line").over(in_file).alias("header_line"))
    return text.join(splits, ["file_path", "_split"]).select(
        "file_path", "modification_date", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_number"),
        "line", "header_line")


def _files(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_modification_time").alias("modification_date"),
                       F.col("value").alias("content"))


def folder_of(path: Column) -> Column:
    """The directory part of a file path."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_plant_file(path: Column) -> Column:
    return path.rlike(PLANT_PATH)


def is_country_file(path: Column) -> Column:
    return F.regexp_extract(folder_of(path), r"([^/]*)$", 1).isin(COUNTRY_FOLDERS)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column, quoted: bool) -> Column:
    """Fields of one line: ';' for plant files, quote-aware ',' for country files."""
    if quoted:
        return F.transform(F.split(line, QUOTED_COMMA, -1), _unquote)
    return F.split(line, ";", -1)


def lines(files: DataFrame, quoted: bool) -> DataFrame:
    """One row per line of every file, with its number (1 = header), its text without line-end
    characters, the file's header fields and the line's fields."""
    if "content" in files.columns:
        header = split_fields(_first_line(F.substring_index("content", "\n", 1)), quoted)
        raw = files.select("file_path", "modification_date", header.alias("header"),
                           F.posexplode(F.split("content", "\n", -1)).alias("_pos", "line"))
        number = F.col("_pos") + 1
    else:
        header = split_fields(_first_line(F.col("header_line")), quoted)
        raw, number = files.withColumn("header", header), F.col("line_number")
    text = F.when(number == 1, _first_line(F.col("line"))).otherwise(F.regexp_replace("line", "\r$", ""))
    return raw.select("file_path", "modification_date", number.cast("int").alias("line_number"),
                      text.alias("line"), "header", split_fields(text, quoted).alias("fields"))


def _first_line(line: Column) -> Column:
    """The first line of a file without its line end and byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")


def field(name: str) -> Column:
    """The value of the named header column on a line; NULL when the file lacks the column, the
    line lacks the field, or the field is empty."""
    value = F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)
    return F.nullif(value, F.lit(""))


def data_lines(files: DataFrame, quoted: bool) -> DataFrame:
    """Non-empty lines after the header."""
    return lines(files, quoted).where((F.col("line_number") > 1) & (F.col("line") != ""))


_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"


def parse_date_time(text: Column) -> Column:
    """'yyyy-MM-dd' (at midnight) or 'yyyy-MM-dd HH:mm:ss' as ``timestamp_ntz``; NULL otherwise."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATE_TIME, i).try_cast("int")
    ok = text.rlike(_DATE_TIME)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.coalesce(part(4), F.lit(0)),
                                  F.coalesce(part(5), F.lit(0)), F.coalesce(part(6), F.lit(0)).cast("decimal(8,6)"))
    return F.when(ok, ts)


def other_columns(files: DataFrame, known: list[str]) -> list[Column]:
    """Text columns for the header names of ``files`` besides ``known``, to add to their bronze rows.

    Names that differ only in case are one column, under the first of them in sorting order. The names are gathered on the driver: there are
    as many as the headers have, whatever the number of files.
    """
    names = file_headers(files).select(F.explode("header").alias("name")).where("name <> ''")
    spellings = names.groupBy(F.lower("name").alias("key")).agg(F.sort_array(F.collect_set("name")).alias("names")) \
        .where(~F.col("key").isin([k.lower() for k in known])).orderBy("key")
    return [F.coalesce(*map(field, row.names)).alias(row.names[0]) for row in spellings.collect()]


def plant_bronze_rows(files: DataFrame, others: Sequence[Column] = ()) -> DataFrame:
    """Bronze rows of the plant files among ``files``: one per non-empty data line, with any ``other_columns``."""
    plant = files.where(is_plant_file(F.col("file_path")))
    parsed = data_lines(plant, quoted=False)
    folder = F.regexp_extract("file_path", PLANT_PATH, 2)
    feed = F.when(folder == "real", "real").when(folder == "reducciones", "reductions").otherwise("coordinated")
    return parsed.select(
        field("Nombre").alias("Nombre"),
        parse_date_time(field("Fecha")).alias("Fecha"),
        read_as("int", field("Hora")).alias("Hora"),
        field("valor").alias("valor"),
        field("Barra").alias("Barra"),
        feed.alias("feed"),
        F.regexp_extract("file_path", PLANT_PATH, 1).alias("resource"),
        "modification_date",
        "file_path",
        *others,
    )


def country_bronze_rows(files: DataFrame, others: Sequence[Column] = ()) -> DataFrame:
    """Bronze rows of the country files among ``files``, with any ``other_columns``; measures as doubles
    whatever their form."""
    country = files.where(is_country_file(F.col("file_path")))
    parsed = data_lines(country, quoted=True)
    return parsed.select(
        F.regexp_extract(folder_of(F.col("file_path")), r"([^/]*)$", 1).alias("feed"),
        field("Entity").alias("Entity"),
        field("Code").alias("Code"),
        read_as("int", field("Year")).alias("Year"),
        *[read_as("double", field(m)).alias(m) for m in COUNTRY_MEASURES],
        field("Source_note").alias("Source_note"),
        "modification_date",
        "file_path",
        *others,
    )


def _is_quoted(path: Column) -> Column:
    return is_country_file(path)


def file_headers(files: DataFrame) -> DataFrame:
    """Per landing file: folder, modification time and header fields."""
    known = files.where(is_plant_file(F.col("file_path")) | is_country_file(F.col("file_path")))
    if "content" in known.columns:
        line = _first_line(F.substring_index("content", "\n", 1))
    else:
        known, line = known.where("line_number = 1"), _first_line(F.col("line"))
    header = F.when(_is_quoted(F.col("file_path")), split_fields(line, True)).otherwise(split_fields(line, False))
    return known.select("file_path", folder_of(F.col("file_path")).alias("folder"), "modification_date",
                        header.alias("header"))


def header_drift(files: DataFrame) -> DataFrame:
    """Per file: its header against the folder's earliest file (ties by path): added and missing
    names in their own order, and whether shared names changed relative order."""
    heads = file_headers(files)
    base = heads.groupBy("folder").agg(
        F.min_by("header", F.struct("modification_date", "file_path")).alias("_base"))
    joined = heads.join(base, "folder")
    h, b = F.col("header"), F.col("_base")
    shared_here = F.filter(h, lambda x: F.array_contains(b, x))
    shared_base = F.filter(b, lambda x: F.array_contains(h, x))
    return joined.select(
        "file_path", "folder", "header",
        F.filter(h, lambda x: ~F.array_contains(b, x)).alias("added"),
        F.filter(b, lambda x: ~F.array_contains(h, x)).alias("missing"),
        (shared_here != shared_base).alias("reordered"),
    )


def bad_lines(files: DataFrame) -> DataFrame:
    """Non-empty data lines whose field count differs from their file's header."""
    parts = []
    for quoted, selector in ((False, is_plant_file), (True, is_country_file)):
        parsed = data_lines(files.where(selector(F.col("file_path"))), quoted)
        parts.append(parsed.select("file_path", "line_number", F.size("header").alias("expected_fields"),
                                   F.size("fields").alias("found_fields"), "line"))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("expected_fields") != F.col("found_fields"))


# Candidate column types, tried in this order; the first that reads every non-empty value wins.
TYPE_CANDIDATES = ["int", "bigint", "double", "date", "timestamp"]
# Text that counts as a number. A cast alone would also read codes such as '12D' and '5f', and padded text.
WHOLE = r"^[+-]?[0-9]+\z"
FRACTION = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_as(kind: str, value: Column) -> Column:
    """The text ``value`` as a type of ``TYPE_CANDIDATES`` or string; NULL where it can't be read so."""
    if kind == "string":
        return value
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if kind == "timestamp":
        return F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(value.rlike(FRACTION if kind == "double" else WHOLE), value.try_cast(kind))


def infer_types(files: DataFrame) -> DataFrame:
    """One type per folder and header column, from the values of all the folder's files."""
    parts = []
    for quoted, selector in ((False, is_plant_file), (True, is_country_file)):
        chosen = files.where(selector(F.col("file_path")))
        heads = file_headers(chosen).select("folder", "file_path", F.posexplode("header").alias("_i", "column_name"))
        counts = heads.groupBy("folder", "column_name").agg(F.countDistinct("file_path").cast("int").alias("files"))
        values = data_lines(chosen, quoted).select(
            folder_of(F.col("file_path")).alias("folder"),
            F.posexplode("header").alias("_i", "column_name"), "fields")
        values = values.select("folder", "column_name", F.nullif(F.get("fields", F.col("_i")), F.lit("")).alias("v"))
        values = values.where(F.col("v").isNotNull())
        checks = values.groupBy("folder", "column_name").agg(
            *[F.bool_and(read_as(k, F.col("v")).isNotNull()).alias(f"_{k}") for k in TYPE_CANDIDATES])
        parts.append(counts.join(checks, ["folder", "column_name"], "left"))
    out = parts[0].unionByName(parts[1])
    inferred = F.lit("string")
    for k in reversed(TYPE_CANDIDATES):
        inferred = F.when(F.coalesce(F.col(f"_{k}"), F.lit(False)), F.lit(k)).otherwise(inferred)
    return out.select("folder", "column_name", "files", inferred.alias("inferred_type"))
