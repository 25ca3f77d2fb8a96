import os

import pytest

from pyspark.sql import functions as F

from terrace.sources import landing
from terrace.sources.landing import scan_landed_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_scan_binds_by_header_name(spark, scratch):
    # Made-up customer lines covering each header variant.
    _write(scratch, "a.csv", "name,email\nAnn,ann@x.io\n\"Lee, Bo\",\"bo \"\"x\"\"@y.io\"\n,\n\"\",\"\"\n")
    _write(scratch, "b.csv", "﻿email,name\ncy@x.io,Cy\n")
    _write(scratch, "c.csv", "name,email,source\nDi,di@x.io,\n")
    _write(scratch, "d.csv", "name\nEd\n")
    _write(scratch, "e.csv", "email,email\nx@y.z,q@r.s\n")
    scan = scan_landed_csv(spark, scratch + "/*.csv")
    rows = sorted((os.path.basename(r.path), r.line_no, r.name, r.email) for r in scan.rows.collect())
    assert rows == [
        ("a.csv", 1, "Ann", "ann@x.io"), ("a.csv", 2, "Lee, Bo", 'bo "x"@y.io'), ("a.csv", 3, "", ""),
        ("a.csv", 4, "", ""), ("b.csv", 1, "Cy", "cy@x.io"), ("c.csv", 1, "Di", "di@x.io"),
        ("d.csv", 1, "Ed", None),
    ]
    assert [os.path.basename(r.path) for r in scan.rejected.collect()] == ["e.csv"]


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = "".join(f"N{i},n{i}@x.io\n" for i in range(1, 20001))
    _write(scratch, "big.csv", "name,email\n" + lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scan = scan_landed_csv(spark, scratch + "/big.csv")
        got = scan.rows.select("line_no", "name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.name) for r in got) == [(i, f"N{i}") for i in range(1, 20001)]


@pytest.mark.parametrize("header", ["name,email", "email,name"])
def test_landed_files_round_trip(spark, scratch, header):
    first, second = header.split(",")
    values = {"name": "Zoë\tQ", "email": " pad@x.io "}
    body = f'"{values[first]}","{values[second]}"\n'
    _write(scratch, "r.csv", header + "\n" + body)
    row = scan_landed_csv(spark, scratch + "/r.csv").rows.first()
    assert (row.name, row.email) == (values["name"], values["email"])


# Made-up records whose fields hold every kind of line break, blank lines and doubled quotes.
BROKEN = ['plain', 'two\nlines', 'a\r\nb', 'a\rb', '\n', '\n\n\n', '"', '""\n"', 'x,"y"\n,', '\r', '', ' pad ', '"\r\n"', 'end\n', 'é\n' * 40, '\r\n\r\n']


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("part_bytes", [7, 31, 1 << 20])
def test_records_stay_whole_wherever_the_file_is_divided(spark, scratch, end, part_bytes, monkeypatch):
    monkeypatch.setattr(landing, "RUN_LINES", 3)
    records = [(f"n{i}", value) for i, value in enumerate(BROKEN * 3)]
    body = "".join(f'{name},"{value.replace(chr(34), chr(34) * 2)}"{end}' for name, value in records)
    with open(f"{scratch}/broken.csv", "w", encoding="utf-8", newline="") as out:
        out.write(f"name,email{end}{body}")
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.set(setting, str(part_bytes))
    try:
        rows = scan_landed_csv(spark, f"{scratch}/broken.csv").rows.collect()
    finally:
        for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
            spark.conf.unset(setting)
    assert [(r.name, r.email) for r in sorted(rows, key=lambda r: r.line_no)] == records
    assert sorted(r.line_no for r in rows) == list(range(1, len(records) + 1))


def test_a_file_with_an_unclosed_quote_is_rejected(spark, scratch):
    _write(scratch, "good.csv", 'name,email\nAnn,"a@x.io"\n')
    _write(scratch, "open.csv", 'name,email\nAnn,"a@x.io\nBo,b@x.io\n')
    scan = scan_landed_csv(spark, scratch + "/*.csv")
    assert [r.name for r in scan.rows.collect()] == ["Ann"]
    assert [(os.path.basename(r.path), r.reason) for r in scan.rejected.collect()] == [("open.csv", "quotes that don't pair")]


def test_a_large_file_takes_more_tasks_than_the_shuffle_setting(spark, tmp_path):
    # Made-up customer lines.
    (tmp_path / "large.txt").write_text("name,email\n" + "".join(f'"a\n{i}",{i}@x.example\n' for i in range(9000)))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        rows = scan_landed_csv(spark, str(tmp_path)).rows
        tasks = rows.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(t["count"] for t in tasks) < 4500
        assert {(r.line_no, r.name, r.email) for r in rows.collect()} == {(i + 1, f"a\n{i}", f"{i}@x.example") for i in range(9000)}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_each_record_is_parsed_once_however_many_columns_are_read(spark, scratch):
    _write(scratch, "a.csv", "name,email,source\nAnn,ann@x.io,web\n")
    plan = scan_landed_csv(spark, scratch + "/a.csv").rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(maxCharsPerColumn,-1), value#") == 1  # the end of a call that parses records
