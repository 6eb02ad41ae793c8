"""Landing tables that a stream keeps current, on made-up files (names and values are invented)."""

import datetime as dt
import os
import uuid

import pytest

from gridcube.sources.landing import landing_folder_stream
from gridcube.streaming import landing_tables
from gridcube.streaming.landing_tables import define_landing_views, run_landing_stream, schema_changes

FILES = [
    ("solar/real/a.csv", "﻿Nombre;Hora;valor;Nota\r\nQuay;03;7;\r\nQuay;03;7;\r\n;4;\r\n"),
    ("tariff/x.csv", 'Day,"Price, net"\n2025-06-01,10\n'),
    ("solar/real/b.csv", "valor;NOMBRE;Tension;Tension\n2.5;Dune;220;110\n3;Dune;;;beyond\n"),
    ("solar/real/c.csv", "Nombre;Hora;Tension;Nota\n"),
    ("tariff/y.csv", 'Day,"Price, net"\n2025-06-02 10:00:00,"n/a ""now"""\n'),
    ("solar/real/d.csv", "Nombre;Hora;Tension;Nota\nDune;12D;9999999999;2025-01-01\n"),
]
CHANGES = [
    ("real", "Hora", "int", "a.csv", 0), ("real", "Hora", "string", "d.csv", 5), ("real", "Nombre", "string", "a.csv", 0),
    ("real", "Nota", "date", "d.csv", 5), ("real", "Nota", "void", "a.csv", 0), ("real", "Tension", "bigint", "d.csv", 5),
    ("real", "Tension", "int", "b.csv", 3), ("real", "valor", "double", "b.csv", 3), ("real", "valor", "int", "a.csv", 0),
    ("tariff", "Day", "date", "x.csv", 0), ("tariff", "Day", "string", "y.csv", 1),
    ("tariff", "Price, net", "int", "x.csv", 0), ("tariff", "Price, net", "string", "y.csv", 1),
]


def deliver(folder, numbers):
    for n in numbers:
        name, text = FILES[n]
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        time = dt.datetime(2025, 6, 1 + n, tzinfo=dt.timezone.utc).timestamp()
        os.utime(f"{folder}/{name}", (time, time))


def run(spark, folder, max_files=None):
    stream = landing_folder_stream(spark, f"{folder}/{{solar/real,tariff}}/*", max_files)
    run_landing_stream(stream, f"{folder}/tables", f"{folder}/checkpoint")


def changes(spark, folder):
    return sorted((r.folder.split("/")[-1], r.column_name, r.data_type, r.since_file.split("/")[-1], r.rows_before)
                  for r in schema_changes(spark, f"{folder}/tables").collect())


def stored_files(folder):
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns
            for path, _, names in os.walk(f"{folder}/tables/rows") for name in names}


@pytest.mark.parametrize("waves, max_files", [([range(6)], None), ([range(6)], 1), ([[0, 1], [2, 3], [4, 5]], None), ([[5, 1], [0], [2, 4, 3]], 2)])
def test_schema_grows_alike_however_files_arrive(spark, tmp_path, waves, max_files):
    for wave in waves:
        before = stored_files(tmp_path)
        deliver(tmp_path, wave)
        run(spark, tmp_path, max_files)
        assert before.items() <= stored_files(tmp_path).items()  # no stored file is written anew
    assert changes(spark, tmp_path) == CHANGES
    before = stored_files(tmp_path)
    run(spark, tmp_path)
    assert stored_files(tmp_path) == before and changes(spark, tmp_path) == CHANGES
    views = {folder.split("/")[-1]: view for folder, view in define_landing_views(spark, f"{tmp_path}/tables", "g" + uuid.uuid4().hex).items()}
    real = spark.table(views["real"])
    assert dict(real.dtypes) | {"Hora": "string", "Tension": "bigint", "valor": "double", "Nota": "date"} == dict(real.dtypes)
    rows = sorted((r.Nombre or "", r.Hora or "", r.valor or 0, r.Tension or 0, r._surplus or [], r._resource) for r in real.collect())
    assert rows == [("", "4", 0, 0, [], "solar"), ("Dune", "", 2.5, 220, ["110"], "solar"), ("Dune", "", 3, 0, ["beyond"], "solar"),
                    ("Dune", "12D", 0, 9999999999, [], "solar"), *[("Quay", "03", 7, 0, [], "solar")] * 2]
    assert sorted(r["Price, net"] for r in spark.table(views["tariff"]).collect()) == ["10", 'n/a "now"']


def test_batch_stopped_halfway_is_stored_once(spark, tmp_path, monkeypatch):
    deliver(tmp_path, [0, 1])
    run(spark, tmp_path)
    deliver(tmp_path, range(2, 6))
    with monkeypatch.context() as patch:
        patch.setattr(landing_tables, "_columns", lambda parsed: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run(spark, tmp_path)
    run(spark, tmp_path)
    assert changes(spark, tmp_path) == CHANGES


def test_nothing_delivered(spark, tmp_path):
    assert schema_changes(spark, f"{tmp_path}/tables").count() == 0
    assert define_landing_views(spark, f"{tmp_path}/tables", "g" + uuid.uuid4().hex) == {}
