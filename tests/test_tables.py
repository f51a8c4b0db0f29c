from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickledger.schemas import DATE, LONG, schema
from clickledger.session import run_concurrently
from clickledger.sources import folders
from clickledger.sources.tables import (
    Table,
    partitions_in,
    partitions_since,
    find_superseded_folders,
)
from tests.support import make_df, stopped_at

DAILY_SCHEMA = schema(day=DATE, n=LONG)


@pytest.fixture
def rows(spark):
    return lambda n, *days: make_df(
        spark, DAILY_SCHEMA, [dict(day=date(2018, 1, d), n=n) for d in days]
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "daily"), DAILY_SCHEMA, "day")
    table.append(rows(1, 1, 2, 3), {"job": 1})
    return table


def content(df):
    return sorted((row.day.day, row.n) for row in df.collect())


def test_replace_keeps_older_partitions_and_drops_empty_ones(table, rows):
    table.replace(partitions_since(date(2018, 1, 2)), rows(2, 3))
    assert content(table.read()) == [(1, 1), (3, 2)]


def test_superseded_folders_are_listed_for_retention(spark, tmp_path, table, rows):
    first_folder, *later_folders = table.folders()
    table.replace(partitions_since(date(2018, 1, 2)), rows(2, 3))
    assert list(find_superseded_folders(spark, str(tmp_path))) == later_folders
    table.replace(partitions_in(["2018-01-01"]), rows(3, 1))
    assert list(find_superseded_folders(spark, str(tmp_path))) == [
        str(Path(first_folder).parent)
    ]


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", F.col("n") + 1))
    assert content(snapshot_df) == [(1, 1), (2, 1), (3, 1)]
    assert content(table.read()) == [(1, 2), (2, 2), (3, 2)]


def test_failed_writes_leave_rows_and_progress_unchanged(table, rows):
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(
            table.read().withColumn("n", F.raise_error("bad row")), {"job": 2}
        )
    with stopped_at("daily"):
        table.overwrite(rows(2, 1), {"job": 2})
    assert content(table.read()) == [(1, 1), (2, 1), (3, 1)]
    assert table.published().progress == {"job": 1}


def test_reads_incrementally_and_discards_earlier_versions(table, rows):
    table.append(rows(2, 3, 4), {"other": 5})
    assert content(table.read(partitions_in(["2018-01-03"]), after_version=1)) == [
        (3, 2)
    ]
    table.discard_through(1)
    assert content(table.read()) == [(3, 2), (4, 2)]
    assert table.published().progress == {"job": 1, "other": 5}


def test_compacts_only_partitions_over_folder_limit(table, rows):
    table.append(rows(2, 3))
    folders_before = table.folders()
    table.compact(max_folders=1)
    assert len(table.folders()) == 3 and table.folders()[:2] == folders_before[:2]
    assert content(table.read()) == [(1, 1), (2, 1), (3, 1), (3, 2)]
    assert table.published().progress == {"job": 1}


def test_rejects_concurrent_writer(table, rows, monkeypatch):
    stale_snapshot = table.published()
    table.append(rows(2, 4))
    monkeypatch.setattr(Table, "published", lambda _: stale_snapshot)
    with pytest.raises(FileExistsError):
        table.append(rows(3, 5))


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer_path = folders.create_scratch_folder(spark, "before")
    with folders.scratch_scope():
        (scoped_path,) = run_concurrently(
            spark, lambda: folders.create_scratch_folder(spark, "inside")
        )
    paths = (outer_path, scoped_path, folders.create_scratch_folder(spark, "after"))
    assert [folders.Folder(spark, path).exists() for path in paths] == [
        True,
        False,
        True,
    ]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_space_requires_checkpoint_dir():
    assert (
        folders._get_shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(make_fake_cluster_session({}), "step")
