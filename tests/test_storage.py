from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.sources.tables import table_from_rows
from footfall.storage import versioned
from footfall.storage.versioned import VersionedTable
from footfall.storage.workspace import working_folder
from tests.support import Stopped, to_multiset

SCHEMA = "id bigint, `a.value` string"


@pytest.fixture
def rows(spark):
    return lambda *values: table_from_rows(spark, values, SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])


def test_new_table_is_empty(stored):
    assert stored.progress() is None
    assert stored.read().columns == ["id", "a.value"]
    assert stored.read().count() == 0


def test_upsert_inserts_updates_and_deletes_by_key(stored, rows):
    stored.replace(rows((None, "a"), (0, "b"), (1, "c"), (2, "d")), 0)
    stored.upsert(
        rows((None, "e"), (1, "gone"), (3, "f"), (4, "g")),
        1,
        F.col("`a.value`") == "gone",
    )
    stored.upsert(rows((3, None), (4, "gone")), 5, F.col("`a.value`") == "gone")
    assert to_multiset(stored.read()) == to_multiset(
        [(None, "e"), (0, "b"), (2, "d"), (3, None)]
    )
    assert to_multiset(stored.read(as_of=4)) == to_multiset(
        [(None, "e"), (0, "b"), (2, "d"), (3, "f"), (4, "g")]
    )
    assert to_multiset(stored.changes_since(1)) == to_multiset([(3, None), (4, "gone")])


def test_reader_sees_later_commits_from_another_instance(spark, stored, rows):
    reader = VersionedTable(spark, stored.path, SCHEMA, ["id"])
    stored.upsert(rows((1, "a")), 1)
    assert reader.progress() == 1
    stored.upsert(rows((1, "b")), 2)
    stored.upsert(rows((2, "c")), 3)
    assert to_multiset(reader.read()) == to_multiset([(1, "b"), (2, "c")])


def test_upsert_skips_already_committed_progress(stored, rows):
    stored.upsert(rows((1, "first")), 7)
    stored.upsert(rows((1, "again")), 7)
    assert to_multiset(stored.read()) == to_multiset([(1, "first")])


@pytest.mark.parametrize("write", [VersionedTable.replace, VersionedTable.upsert])
def test_interrupted_write_leaves_table_unchanged(
    stored, rows, stop_before_marker, write
):
    stored.replace(rows((1, "old")), 0)
    stop_before_marker("_commits")
    with pytest.raises(Stopped):
        write(stored, rows((1, "lost"), (2, "lost")), 1)
    assert to_multiset(stored.read()) == to_multiset([(1, "old")])
    write(stored, rows((1, "new")), 1)
    assert to_multiset(stored.read()) == to_multiset([(1, "new")])


def test_compaction_preserves_rows_and_progress(stored, rows):
    for progress in range(11):
        stored.upsert(rows((progress % 2, str(progress))), progress)
    stored.compact()
    assert to_multiset(stored.read()) == to_multiset([(0, "10"), (1, "9")])
    assert stored.progress() == 10
    superseded = stored.superseded_folders()
    assert len(superseded) == 11
    assert not [
        file
        for file in stored.read().inputFiles()
        for folder in superseded
        if f"{folder}/" in file
    ]


def test_compaction_is_deferred_until_changes_exceed_snapshot_size(
    spark, stored, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "_CHANGES_PER_REVIEW", 2)
    large_df = spark.range(5000, numPartitions=1).select(
        "id", F.md5(F.hex("id")).alias("a.value")
    )
    stored.compact_if_due()
    stored.replace(large_df, 0)
    superseded_counts = []
    for progress, changes_df in enumerate(
        [rows((1, "a")), rows((2, "b")), large_df, rows((3, "c"))], 1
    ):
        stored.upsert(changes_df, progress)
        stored.compact_if_due()
        superseded_counts.append(len(stored.superseded_folders()))
    assert superseded_counts == [0, 0, 0, 5]
    assert to_multiset(stored.read()) == to_multiset(
        large_df.filter("id <> 3")
    ) + to_multiset([(3, "c")])


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_working_folders_are_unique_and_under_checkpoint_directory():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert working_folder(cluster_session, "x").startswith("hdfs:///shared/footfall/x-")
    assert working_folder(cluster_session, "x") != working_folder(cluster_session, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_working_folder_requires_checkpoint_directory_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        working_folder(make_fake_session(master, {}), "x")
