"""Landing-file parsing, checks and ingest on made-up files (names and values are invented)."""

import datetime as dt
import os
import tempfile

import pytest
from gridcube.sources.landing import (
    FILES_SCHEMA,
    bad_lines,
    country_bronze_rows,
    header_drift,
    infer_types,
    plant_bronze_rows,
    read_landing_folder,
    read_landing_lines,
)

T1 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
BOM = "﻿"

FILES = [
    ("/land/solar/real/a.csv", T1, BOM + "Nombre;Fecha;Hora;valor\r\nPeña 1;2025-06-01;3;1,5\r\nB;2025-06-01;4\r\n"),
    ("/land/solar/real/b.csv", T2, "valor;Nombre;Barra;Hora;Fecha\n2;C;X1;5;2025-06-02\n\n"),
    ("/land/eolic/coor/c.csv", T1, "Nombre;Fecha;valor\nD;2025-06-03 10:30:00;7,25\nE;not a date;s/i\n"),
    ("/land/eolic/reducciones/empty.csv", T1, "Nombre;Fecha;valor\n"),
    ("/land/installed_solar/x.csv", T1, "Entity,Code,Year,Solar_Capacity\nChile,CHL,2020,1\n"
                                        "\"Korea, South\",KOR,2020,2\n"),
    ("/land/installed_solar/y.csv", T2, "Year,Entity,Solar_Capacity,Code,Source_note\n"
                                        "2021,Chile,1.5,CHL,\"note, with comma\"\n2022,World\n"),
    ("/land/other/ignored.csv", T1, "a,b\n1,2\n"),
]


def files(spark):
    return spark.createDataFrame(FILES, FILES_SCHEMA)


def test_plant_rows_bind_by_name(spark):
    rows = {(r.Nombre, r.file_path[-5:]): r for r in plant_bronze_rows(files(spark)).collect()}
    assert len(rows) == 5
    a = rows[("Peña 1", "a.csv")]
    assert (a.Fecha, a.Hora, a.valor, a.Barra, a.feed, a.resource) == (
        dt.datetime(2025, 6, 1), 3, "1,5", None, "real", "solar")
    assert rows[("B", "a.csv")].valor is None
    c = rows[("C", "b.csv")]
    assert (c.Fecha, c.Hora, c.valor, c.Barra) == (dt.datetime(2025, 6, 2), 5, "2", "X1")
    assert rows[("D", "c.csv")].Fecha == dt.datetime(2025, 6, 3, 10, 30)
    assert rows[("D", "c.csv")].feed == "coordinated"
    assert rows[("E", "c.csv")].Fecha is None


def test_country_rows_quotes_and_widening(spark):
    rows = sorted(country_bronze_rows(files(spark)).collect(), key=lambda r: (r.Year, r.Entity))
    assert [(r.Entity, r.Year, r.Solar_Capacity, r.Source_note) for r in rows] == [
        ("Chile", 2020, 1.0, None), ("Korea, South", 2020, 2.0, None), ("Chile", 2021, 1.5, "note, with comma"),
        ("World", 2022, None, None)]
    assert {r.feed for r in rows} == {"installed_solar"}


def test_bad_lines_and_header_drift(spark):
    bad = sorted((r.file_path[-5:], r.line_number, r.expected_fields, r.found_fields)
                 for r in bad_lines(files(spark)).collect())
    assert bad == [("a.csv", 3, 4, 3), ("y.csv", 3, 5, 2)]
    drift = {r.file_path[-5:]: r for r in header_drift(files(spark)).collect()}
    assert drift["x.csv"].added == [] and drift["x.csv"].reordered is False
    assert drift["y.csv"].added == ["Source_note"] and drift["y.csv"].missing == []
    assert drift["y.csv"].reordered is True
    assert drift["b.csv"].added == ["Barra"] and drift["b.csv"].reordered is True


def test_codes_are_not_numbers(spark):
    text = "Nombre;Fecha;Hora;valor;Barra;Nivel\nA;2025-06-01;3;12D; 12 ;1e3\nB;2025-06-01;+4;5f;7;.5\n"
    made_up = spark.createDataFrame([("/l/solar/real/a.csv", T1, text)], FILES_SCHEMA)
    types = {r.column_name: r.inferred_type for r in infer_types(made_up).collect()}
    assert types == {"Nombre": "string", "Fecha": "date", "Hora": "int", "valor": "string", "Barra": "string", "Nivel": "double"}


@pytest.fixture(params=["4k", "64m"])
def long_files(spark, tmp_path, request):
    """A folder of files, one of them far longer than a split; the header returns within it."""
    header = BOM + "Nombre;Fecha;Hora;valor\r\n"
    body = "".join(f"Peña {i};2025-06-01;{i % 24};{i},5\r\n" + ("\n" if i % 97 == 0 else "") + ("short\r\n" if i % 501 == 0 else "")
                   for i in range(3000))
    texts = {"solar/real/long.csv": header + body + header[1:] + body, "solar/real/one.csv": header[1:].strip(),
             "eolic/coor/b.csv": "valor;Nombre;Barra;Fecha\n2;C;X1;2025-06-02\n\n",
             "installed_solar/x.csv": 'Entity,Code,Year,Solar_Capacity\nChile,CHL,2020,1\n"Korea, South",KOR,2020,2'}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{tmp_path}/{name}"), exist_ok=True)
        with open(f"{tmp_path}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield f"{tmp_path}"
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_split_files_equal_whole_files(spark, long_files, tmp_path):
    path = f"{long_files}/{{solar/real,eolic/coor,installed_solar}}/*"
    whole, split = read_landing_folder(spark, path), read_landing_lines(spark, path)
    for rows in (plant_bronze_rows, country_bronze_rows, bad_lines, header_drift, infer_types):
        assert sorted(map(repr, rows(split).collect())) == sorted(map(repr, rows(whole).collect())), rows
    if spark.conf.get("spark.sql.files.maxPartitionBytes") == "4k":
        assert spark.read.text(f"{long_files}/solar/real/long.csv").rdd.getNumPartitions() > 20


def test_infer_types(spark):
    types = {(r.folder.split("/")[-1], r.column_name): (r.files, r.inferred_type)
             for r in infer_types(files(spark)).collect()}
    assert types[("installed_solar", "Solar_Capacity")] == (2, "double")
    assert types[("installed_solar", "Year")] == (2, "int")
    assert types[("installed_solar", "Source_note")] == (1, "string")
    assert types[("real", "Fecha")] == (2, "date")
    assert types[("real", "valor")] == (2, "string")
    assert types[("coor", "Fecha")] == (1, "string")
    assert types[("reducciones", "valor")] == (1, "string")


def _write(root, path, stamp, content):
    target = root + path
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as handle:
        handle.write(content)
    os.utime(target, (stamp.timestamp(), stamp.timestamp()))
