"""The commit log: snapshots stand for the records they cover."""

from fixtura.sources.warehouse import APPEND, REPLACE, Warehouse

from helpers import rows_of


def _put(wh, table, value, mode, run, token=None):
    path = wh.stage(table, wh.spark.createDataFrame([(value,)], "v int"), run)
    wh.commit([(table, path, mode)], run, token)


def test_snapshot_keeps_tables_and_tokens(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_snapshot(0)  # an empty log gives none
    assert wh.tokens() == set()
    _put(wh, "a", 1, REPLACE, "r1")
    _put(wh, "a", 2, REPLACE, "r2")
    _put(wh, "a", 3, APPEND, "r3", token="batch-1")
    _put(wh, "b", 4, APPEND, "r4")
    wh.write_snapshot(0)
    wh.write_snapshot(0)  # nothing new to cover

    again = Warehouse(spark, wh.root)
    assert len(again._snapshot()) == 3  # the replaced version of "a" is gone
    assert again._log().count() == 0
    _put(again, "a", 3, APPEND, "r5", token="batch-1")  # a retried batch
    _put(again, "a", 5, APPEND, "r6", token="batch-2")
    for reader in (again, Warehouse(spark, wh.root)):
        assert rows_of(reader.read("a")) == [(2,), (3,), (5,)]
        assert rows_of(reader.read("b")) == [(4,)]
        assert reader.tokens() == {"batch-1", "batch-2"}


def test_commits_write_snapshots_of_long_logs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fixtura.sources.warehouse.SNAPSHOT_RECORDS", 3)
    monkeypatch.setattr("fixtura.sources.warehouse.SETTLED_NS", 0)
    monkeypatch.setattr(Warehouse.write_snapshot, "__defaults__", (0,))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert not wh.has_table("a")
    for i in range(4):
        _put(wh, "a", i, APPEND, f"r{i}")
    assert len(Warehouse(spark, wh.root)._snapshot()) == 3
    assert rows_of(wh.read("a")) == [(0,), (1,), (2,), (3,)]
