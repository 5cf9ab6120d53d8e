"""Delivered-line parsing against a plain-Python reading of the same rule, plus odd made-up lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from clickmart.sources import event_files
from clickmart.sources.tables import EVENT_LINES_SCHEMA, read_event_lines
from tests.conftest import data_root

_INT = re.compile(r"^[+-]?\d+$")
_DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
_QUOTED_OK = re.compile(r'^("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*))*$')


def classify(text: str):
    text = text[:-1] if text.endswith("\r") else text
    if text == "" or text == event_files.HEADER:
        return None, None
    if not _QUOTED_OK.match(text):
        return "field_count", None
    fields = next(csv.reader([text]))
    if len(fields) != 9:
        return "field_count", None
    fields = [f if f != "" else None for f in fields]
    t = fields[0]
    if t is not None:
        try:
            if not t.endswith(" UTC") or len(t) != 23:
                raise ValueError
            dt.datetime.strptime(t[:-4], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "bad_time", None
    for i in (2, 3, 7):
        if fields[i] is not None and (not _INT.match(fields[i]) or not -(2**63) <= int(fields[i]) < 2**63):
            return "bad_number", None
    if fields[6] is not None and not _DEC.match(fields[6]):
        return "bad_number", None
    return "data", fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, scale):
    lines = read_event_lines(spark, os.path.join(data_root(), scale))
    rows = lines.toPandas()
    expect_bad, expect_data = {}, {}
    for r in rows.itertuples(index=False):
        kind, fields = classify(r.line_text)
        if kind == "data":
            expect_data[(r.file_name, r.line_no)] = fields
        elif kind is not None:
            expect_bad[r.line_id] = kind
    bad = {r.line_id: r.reason for r in event_files.quarantine_event_lines(lines).collect()}
    assert bad == expect_bad
    data = event_files.parse_event_lines(lines).toPandas()
    assert len(data) == len(expect_data)
    for r in data.itertuples(index=False):
        f = expect_data[(r.source_file, r.source_line)]
        assert r.event_type == f[1] and r.brand == f[5] and r.user_session == f[8]
        assert (None if pd.isna(r.product_id) else int(r.product_id)) == (None if f[2] is None else int(f[2]))


def test_odd_lines(spark):
    # Made-up lines covering quoting, a carriage return, a repeated header and malformed rows.
    texts = [
        event_files.HEADER,
        '2019-11-02 10:00:00 UTC,view,1,2,a.b,"o""mara",1.50,3,s\r',
        '2019-11-02 10:00:00 UTC,view,1,2,,"kestrel, co",2,3,',
        "",
        event_files.HEADER + "\r",
        "2019-11-02 10:00:00 UTC,view,1,2,a.b,x,1.5,3",
        '2019-11-02 10:00:00 UTC,view,1,2,a.b,"open,1.5,3,s',
        "2019-11-31 25:61:00 UTC,view,1,2,a.b,x,1.5,3,s",
        "2019-11-02 10:00:00 UTC,view,1,2,a.b,x,n/a,3,s",
        "2019-11-02 10:00:00 UTC,view,99999999999999999999,2,a.b,x,1.5,3,s",
        ",,,,,,,,",
    ]
    rows = [(i, "f.csv", dt.datetime(2019, 11, 3), i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, EVENT_LINES_SCHEMA)
    bad = {r.line_id: r.reason for r in event_files.quarantine_event_lines(lines).collect()}
    assert bad == {5: "field_count", 6: "field_count", 7: "bad_time", 8: "bad_number", 9: "bad_number"}
    data = {r.source_line: r for r in event_files.parse_event_lines(lines).collect()}
    assert sorted(data) == [2, 3, 11]
    assert data[2].brand == 'o"mara' and data[2].user_session == "s" and data[2].price == 1.5
    assert data[3].brand == "kestrel, co" and data[3].category_code is None and data[3].user_session is None
    assert data[2].event_time == dt.datetime(2019, 11, 2, 10, 0)
    assert all(getattr(data[11], c) is None for c in ("event_time", "product_id", "brand", "price"))
