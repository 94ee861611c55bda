"""Table sinks: sorted id lists and first-write-wins appends."""

from __future__ import annotations

from mintlens.sinks.tables import append_new_keys, write_id_list


def test_id_list_sorted_distinct_in_part_order(spark, tmp_path):
    ids = spark.range(5000).selectExpr(
        "lpad(cast((id * 7919) % 5000 as string), 6, '0') as coin_id")
    out = tmp_path / "ids"
    assert write_id_list(spark, ids.union(ids), "coin_id", "failed", str(out)) == str(out)
    lines = [line.strip() for part in sorted(out.glob("part-*")) for line in part.open()]
    assert lines == sorted({f"{i:06d}" for i in range(5000)})
    assert write_id_list(spark, ids.limit(0), "coin_id", "failed", str(tmp_path / "none")) is None
    assert not (tmp_path / "none").exists()


def test_append_new_keys_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "facts")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    append_new_keys(spark, first, path, ["k"])
    again = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c2")], "k long, v string")
    out = append_new_keys(spark, again, path, ["k"])
    rows = {r.k: r.v for r in out.collect()}
    assert rows[1] == "a" and rows[2] == "b" and rows[3] in {"c", "c2"}
    assert out.count() == 3
    assert append_new_keys(spark, again, path, ["k"]).count() == 3
