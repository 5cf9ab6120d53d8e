"""CSV exports read as written, loads that were stopped and run again, and how tables are packed."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickmart.operators.numbering import number_rows
from clickmart.plans import ingest
from clickmart.session import checkpoint_root
from clickmart.sources import event_files
from clickmart.sources.tables import BRONZE_COLUMNS, read_event_lines, read_shop_events, stored
from clickmart.sources.warehouse import Warehouse

# Events made up for the test: line breaks, quotes, backslashes, blanks and empty fields.
PLAIN = [
    '2019-11-02 10:00:00 UTC,view,1,2,a.b,"o""mara",1.5,3,s1',
    '2019-11-02 10:00:01 UTC, cart ,1,2,"","kestrel, co",1.0E7,3,\u00a0x\u00a0',
    "2019-11-02 10:00:01 UTC, cart ,1,2,,\\,1.0E7,3,",
    ",,,,,,,,",
    ",,,,,,,,",
]
BROKEN = ['2019-11-03 00:00:00 UTC,purchase,7,,"two\nlines",","",\n""\\""\r\n,",0.1,4,"\r"']


def _bronze(spark, root):
    return event_files.read_bronze(spark, f"{root}/bronze_events")


def test_export_is_read_as_written(spark, tmp_path):
    folder, root = tmp_path / "a month's export", str(tmp_path / "warehouse")
    folder.mkdir()
    for name, lines in (("1.csv", PLAIN), ("2 breaks.csv", BROKEN), ("3.csv", [])):
        (folder / name).write_bytes("\n".join([event_files.HEADER, *lines, ""]).encode())
    assert ingest.load_csv_export(spark, str(folder), root) == 6
    rows = sorted(map(tuple, _bronze(spark, root).select(*BRONZE_COLUMNS).collect()), key=str)
    at = dt.datetime(2019, 11, 2, 10)
    nothing = (None,) * 9
    assert rows == sorted(
        [
            (at, "view", 1, 2, "a.b", 'o"mara', 1.5, 3, "s1"),
            (at + dt.timedelta(seconds=1), " cart ", 1, 2, None, "kestrel, co", 1e7, 3, "\u00a0x\u00a0"),
            (at + dt.timedelta(seconds=1), " cart ", 1, 2, None, "\\", 1e7, 3, None),
            nothing,
            nothing,
            (dt.datetime(2019, 11, 3), "purchase", 7, None, "two\nlines", ',",\n"\\"\r\n,', 0.1, 4, "\r"),
        ],
        key=str,
    )


def test_exports_append_and_reload_in_place(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    for name in ("october", "november"):
        (tmp_path / f"{name}.csv").write_text("\n".join([event_files.HEADER, *PLAIN]))
    assert ingest.load_csv_export(spark, str(tmp_path / "missing.csv"), root) == 0
    assert ingest.load_csv_export(spark, str(tmp_path / "october.csv"), root) == 5
    assert ingest.load_csv_export(spark, str(tmp_path / "november.csv"), root) == 10
    assert ingest.load_csv_export(spark, str(tmp_path / "november.csv"), root) == 10
    assert ingest.load_csv_export(spark, str(tmp_path / "missing.csv"), root) == 10


def test_a_stopped_first_load_is_repeated(spark, tmp_path, sf0001):
    export, lines = read_shop_events(spark, sf0001), read_event_lines(spark, sf0001)
    expected = export.count() + event_files.parse_event_lines(lines).count()
    # A stop while the first rows were written: the folder is there, and no data in it.
    stopped = tmp_path / "stopped"
    (stopped / "bronze_events" / ".spark-staging-made-up" / "source_file=shop_events").mkdir(parents=True)
    assert ingest.load_bronze(spark, sf0001, str(stopped)) == expected
    # A stop after the rows of the export and of one delivered file, before the manifest names them.
    later = str(tmp_path / "later")
    event_files.write_export(export.limit(100), "shop_events", f"{later}/bronze_events")
    one = lines.agg(F.min("file_name")).first()[0]
    event_files.write_by_file(event_files.parse_event_lines(lines.where(F.col("file_name") == one)), f"{later}/bronze_events", "source_file")
    for _ in range(2):
        assert ingest.load_bronze(spark, sf0001, later) == expected


def test_a_line_is_split_once(spark, sf0001):
    plan = event_files.parse_event_lines(read_event_lines(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_written_tables_are_packed(spark, tmp_path):
    """Every step of a build that writes all events keeps them in files packed with zstd."""
    # Made up for this test.
    rows = spark.createDataFrame([(i, f"file-{i % 2}") for i in range(20)], "id long, source_file string")
    stored(rows, "rows")
    number_rows(rows, ["id"], "n")
    Warehouse(spark, f"{tmp_path}/warehouse").replace("rows", rows)
    event_files.write_by_file(rows, f"{tmp_path}/by-file", "source_file")
    scratch = Path(checkpoint_root(spark).removeprefix("file:"))
    folders = [max(scratch.glob(f"{name}-*"), key=lambda p: p.stat().st_mtime) for name in ("rows", "numbered-rows")]
    for folder in [*folders, tmp_path / "warehouse" / "rows", tmp_path / "by-file"]:
        files = list(folder.rglob("part-*.parquet"))
        assert files
        for file in files:
            groups = pq.ParquetFile(file).metadata
            assert all(groups.row_group(i).column(0).compression == "ZSTD" for i in range(groups.num_row_groups))
