"""Pair extraction agrees with Python's HTML parser and JSON module."""

from __future__ import annotations

import json
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from mintlens.operators import pairs
from mintlens.sources.tables import read_table


class _Rows(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self.in_body, self.row, self.cell = [], 0, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "tbody":
            self.in_body += 1
        elif tag == "tr" and self.in_body:
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "tbody":
            self.in_body -= 1
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None
        elif tag == "td" and self.cell is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _expected(folder):
    html, js = {}, {}
    for r in pq.read_table(f"{folder}/pair_captures.parquet").to_pylist():
        if r["status"] != 200:
            continue
        key = (r["capture_id"], r["priority"])
        if r["priority"] in (3, 4):
            p = _Rows()
            p.feed(r["body"])
            html[key] = [tuple(row[:5]) for row in p.rows if len(row) >= 5]
        elif r["priority"] in (1, 2):
            try:
                items = json.loads(r["body"])["data"]["newPairs"]
            except (ValueError, KeyError, TypeError):
                continue
            if items is None:
                continue
            js[key] = [tuple(i.get(k) for k in pairs.JSON_FIELDS.values()) for i in items]
    return html, js


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def captured(request, spark, data_root):
    folder = str(data_root / request.param)
    return _expected(folder), read_table(spark, folder, "pair_captures")


def test_html_rows_match_parser(captured):
    (html, _), df = captured
    got: dict = {}
    for r in pairs.pairs_from_html(df).orderBy("position").collect():
        got.setdefault((r.capture_id, r.priority), []).append(
            tuple(r[c] for c in pairs.PAIR_FIELDS))
    assert got == {k: v for k, v in html.items() if v}


def test_json_rows_match(captured):
    (_, js), df = captured
    got: dict = {}
    for r in pairs.pairs_from_json(df).orderBy("position").collect():
        got.setdefault((r.capture_id, r.priority), []).append(
            tuple(r[c] for c in pairs.JSON_FIELDS))
    assert got == {k: v for k, v in js.items() if v}


def test_first_usable_source(captured):
    (html, js), df = captured
    rows = pairs.first_usable_source(df).collect()
    chosen = {(r.capture_id, r.priority) for r in rows}
    found = {**{k: v for k, v in js.items() if v}, **{k: v for k, v in html.items() if v}}
    for cid in {k[0] for k in found}:
        best = min(p for c, p in found if c == cid)
        assert {k for k in chosen if k[0] == cid} == {(cid, best)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pair_csv_round_trip(spark, data_root, scale, tmp_path):
    from mintlens.plans import pairs as pair_jobs

    folder = str(data_root / scale)
    want = sorted(tuple(r) for r in pairs.first_usable_source(
        read_table(spark, folder, "pair_captures")).drop("position", "source").collect())
    out = str(tmp_path / "pairs_csv")
    got = sorted(tuple(r) for r in pair_jobs.pair_capture_job(spark, folder, output=out).collect())
    assert got == want
    with open(next((tmp_path / "pairs_csv").glob("part-*.csv"))) as f:
        assert f.readline().strip().split(",")[:3] == ["capture_id", "priority", "pair_name"]


def test_screen_parses_money_and_age(spark):
    # Made-up screen rows with display formats as the page shows them.
    rows = [(1, "AAA/SOL", "$1", "+5%", "$12.3K", "$24.6K", "45m"),
            (1, "BBB/SOL", "$1", "-2%", "$2.6M", "$1.3M", "7h"),
            (1, "CCC/SOL", "$1", "0%", "$999", "$5K", "1h"),       # too little liquidity
            (1, "DDD/SOL", "$1", "0%", "$5K", "$5K", "2d"),        # too old
            (2, "EEE/SOL", "$1", "1.5%", "$1,000", "$10", "12h")]  # both bounds inclusive
    df = spark.createDataFrame(rows, "capture_id long, pair_name string, price string, "
                                     "price_change string, liquidity string, volume string, "
                                     "age string")
    typed = {r.pair_name: r for r in pairs.typed_pairs(df).collect()}
    assert typed["AAA/SOL"].liquidity_usd == pytest.approx(12_300.0)
    assert typed["BBB/SOL"].volume_usd == pytest.approx(1_300_000.0)
    assert typed["AAA/SOL"].age_hours == pytest.approx(0.75)
    assert typed["EEE/SOL"].price_change_pct == pytest.approx(1.5)
    screened = {(r.capture_id, r.rank): r.pair_name
                for r in pairs.new_pairs_screen(pairs.typed_pairs(df)).collect()}
    assert screened == {(1, 1): "AAA/SOL", (1, 2): "BBB/SOL", (2, 1): "EEE/SOL"}


def test_first_source_by_priority_then_name_and_cells_without_end_tags(spark):
    def reply(*names):
        return '{"data": {"newPairs": [' + ", ".join(f'{{"pairName": "{n}", "price": 1.5}}' for n in names) + "]}}"

    page = ("<table><thead><tr><th>x</thead><tbody><tr><td>P<b>1</b><td>a<td>b<td>c<td>d<td>3h"
            "<tr><td>short<td>row<tr class=x><td>P2</td><td> e <td>f<td>g</td><td>h</tr></table><tr><td>1<td>2<td>3<td>4<td>5")
    rows = [(1, "b", 1, 200, reply("late")), (1, "a", 1, 200, reply("x", "y", "x")), (1, "c", 0, 200, reply("none")),
            (2, "a", 1, 200, reply()), (2, "b", 2, 500, reply("failed")), (2, "page", 3, 200, page), (3, "a", 1, 200, "oops")]
    captures = spark.createDataFrame(rows, "capture_id long, source string, priority int, status int, body string")
    found = sorted(tuple(r)[:6] for r in pairs.first_usable_source(captures).collect())
    assert found == [(1, "a", 1, 0, "x", "1.5"), (1, "a", 1, 1, "y", "1.5"), (1, "a", 1, 2, "x", "1.5"),
                     (2, "page", 3, 0, "P1", "a"), (2, "page", 3, 1, "P2", "e")]
