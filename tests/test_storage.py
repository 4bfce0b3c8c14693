import shutil
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayledger.ledger import MAX_PENDING_MERGES, Ledger
from stayledger.sources.files import Location
from stayledger.sources.scratch import materialise, scratch_scope, get_shared_folder
from stayledger.sources.snapshots import Snapshot, open_tables
from stayledger.tables import Change, Edit
from tests.support.folders import assert_same_rows, collect_as_dict


def test_edits_apply_in_order_and_compaction_limits_pending_merges(spark, out):
    ledger, expected = Ledger(spark, out), {}
    for step in range(2 * MAX_PENDING_MERGES):
        kind = ["append", "merge", "delete", "merge"][step % 4]
        keys = (
            range(10 * step, 10 * step + 5)
            if kind == "append"
            else range(step % 5, step % 5 + 2)
        )
        edit_df = spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
            "id", f"{step} AS step"
        )
        ledger.commit(Change([Edit("things", kind, edit_df)]))
        expected = {key: value for key, value in expected.items() if key not in keys}
        if kind != "delete":
            expected |= dict.fromkeys(keys, step)
        assert collect_as_dict(open_tables(spark, out).things, "id", "step") == expected
    parts = Snapshot.read(Location(spark, out)).parts["things"]
    assert sum(part.kind in ("merge", "delete") for part in parts) <= MAX_PENDING_MERGES


def test_appends_over_max_parts_are_compacted_without_rewriting_base_part(
    spark, out, monkeypatch
):
    monkeypatch.setattr("stayledger.ledger.MAX_PARTS", 3)
    ledger, part_counts = Ledger(spark, out), []
    for step in range(5):
        ledger.commit(
            Change(
                [Edit("things", "append", spark.range(step, step + 1, numPartitions=1))]
            )
        )
        part_counts.append(len(Snapshot.read(ledger.folder).parts["things"]))
    assert part_counts == [1, 2, 3, 2, 3]
    assert ledger.snapshot.parts["things"][0].version == 1
    assert_same_rows(ledger.tables.things, spark.range(5))


def test_small_edits_are_compacted_together_and_only_large_edits_rewrite_base_part(
    spark, out, monkeypatch
):
    monkeypatch.setattr("stayledger.ledger.MAX_PENDING_MERGES", 4)
    ledger, expected = Ledger(spark, out), {}

    def commit_edit(kind, keys):
        edit_df = spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
            "id", f"{ledger.version} AS step"
        )
        expected.update(
            dict.fromkeys(keys, None if kind == "delete" else ledger.version)
        )
        ledger.commit(Change([Edit("things", kind, edit_df)]))
        assert collect_as_dict(ledger.tables.things, "id", "step") == {
            k: v for k, v in expected.items() if v is not None
        }
        return [part.version for part in ledger.snapshot.parts["things"]]

    commit_edit("replace", range(1000))
    assert commit_edit("merge", range(100)) == commit_edit("delete", range(0)) == [1, 2]
    for step in range(9):
        part_versions = commit_edit(
            ["merge", "delete", "merge"][step % 3], range(95 + step, 97 + step)
        )
        assert part_versions[:2] == [1, 2] and len(part_versions) <= 7
    for _ in range(4):
        part_versions = commit_edit("merge", range(300, 900))
    assert part_versions[0] > 2


def test_concurrent_writer_cannot_publish_same_version(spark, out):
    first_writer = Ledger(spark, out)
    second_writer = Ledger(spark, out)
    first_writer.publish(things=spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(things=spark.range(2))
    assert open_tables(spark, out).things.count() == 1


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialise(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_shared_folder(spark).path).path
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
