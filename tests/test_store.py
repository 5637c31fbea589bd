"""Tests for atomic table commits and for shared scratch storage and its cleanup."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import collect_sorted
from tests.support.faults import inject_task_failure
from tieout.distributed.frames import literal_rows
from tieout.distributed.scratch import materialize, get_shared_folder, temporary_table
from tieout.sources.store import MAX_PARTS, Append, Drop, Replace, TableStore, Upsert


def test_replace_keeps_previous_snapshot_readable(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    reader = TableStore(spark, tmp_path)
    with pytest.raises(KeyError, match="numbers"):
        reader.read("numbers")
    snapshot_df = writer.replace("numbers", spark.range(2), edition=1)
    writer.replace("numbers", spark.range(5, 6), edition=2)
    assert collect_sorted(snapshot_df, "id") == [0, 1]
    assert collect_sorted(reader.read("numbers"), "id") == [5]
    assert reader.notes("numbers") == {"edition": 2}
    assert collect_sorted(spark.read.parquet(*reader.paths("numbers")), "id") == [5]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace_all({"one": spark.range(1), "two": spark.range(1)})
    with pytest.raises(SparkRuntimeException):
        store.commit(
            {
                "one": Append(spark.range(9)),
                "two": Replace(inject_task_failure(spark.range(9))),
            }
        )
    reopened = TableStore(spark, tmp_path)
    assert (
        collect_sorted(reopened.read("one"), "id")
        == collect_sorted(reopened.read("two"), "id")
        == [0]
    )


def test_commit_rejects_schema_or_key_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="does not fit"):
        store.commit({"numbers": Append(spark.range(1).toDF("other"))})
    store.commit({"numbers": Upsert(spark.range(2), ["id"])})
    with pytest.raises(ValueError, match="does not fit"):
        store.commit({"numbers": Append(spark.range(1))})
    assert collect_sorted(store.read("numbers"), "id") == [0, 1]


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    rng = random.Random(3)
    expected = {}
    for step in range(MAX_PARTS + 4):
        rows = [
            {"key": key, "value": step, "stands": rng.choice([True, True, False, None])}
            for key in rng.sample([None, "", *"abcdef"], 3)
        ]
        batch_df = literal_rows(spark, rows, "key string, value int, stands boolean")
        store.commit({"pairs": Upsert(batch_df, ["key"], keep="stands")})
        for row in rows:
            expected[row["key"]] = step
            if not row["stands"]:
                del expected[row["key"]]
        stored = collect_sorted(store.read("pairs"))
        assert dict(stored) == expected and len(stored) == len(expected)
        assert len(store.paths("pairs")) < MAX_PARTS


def test_expiry_deletes_only_own_superseded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tieout.sources.store.MAX_PARTS", 3)
    TableStore(spark, tmp_path).replace("numbers", spark.range(1))
    (tmp_path / "numbers" / "part-of-someone-else").mkdir()
    other_writer_paths = set((tmp_path / "numbers").iterdir())

    store = TableStore(spark, tmp_path, expire_after=1)
    for step in range(1, 6):
        snapshot_df = store.read("numbers")
        store.commit({"numbers": Upsert(spark.range(step, step + 1), ["id"])})
        assert snapshot_df.count() == step and store.read("numbers").count() == step + 1
    assert set((tmp_path / "numbers").iterdir()) == other_writer_paths | set(
        map(Path, store.paths("numbers"))
    )


def test_time_travel_snapshot_is_read_only(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    snapshot = TableStore(spark, tmp_path, at_version=store.version)
    store.commit({"numbers": Drop()})
    assert "numbers" not in store and snapshot.read("numbers").count() == 2
    with pytest.raises(ValueError, match="cannot be changed"):
        snapshot.replace("numbers", spark.range(1))


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )
    with temporary_table(spark.range(3), "short-lived") as temp_df:
        assert temp_df.count() == 3 and list(checkpoint_dir.glob("short-lived*"))
    assert not list(checkpoint_dir.glob("short-lived*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
