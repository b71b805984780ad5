"""Test atomic commits across multiple tables."""

from collections import Counter
from contextlib import suppress

import pytest

from exprlake.session import run_concurrently
from exprlake.sinks.table_set import TableSpec, TableSet
from exprlake.skew import LookupTable
from tests.builders import sorted_rows, table

ROW_SCHEMA = "run_id string, n int"
LAYOUT = {
    "runs": TableSpec("run_id string", ("run_id",), format="json"),
    "rows": TableSpec(ROW_SCHEMA, ("run_id",), "runs"),
    "log": TableSpec(ROW_SCHEMA),
}


@pytest.fixture
def stored(spark, out) -> TableSet:
    table_set = TableSet(spark, out, LAYOUT)
    for runs, rows in (("abc", [("a", 1), ("b", 1), ("c", 1)]), ("ab", [("a", 2)])):
        df = table(spark, ROW_SCHEMA, rows)
        table_set.publish(
            runs=table(spark, "run_id string", list(zip(runs))), rows=df, log=df
        )
    return table_set


def test_upserting_parent_row_replaces_its_child_rows(stored):
    assert sorted_rows(stored.read("rows")) == [("a", 2), ("c", 1)]
    assert sorted_rows(stored.read("runs")) == [("a",), ("b",), ("c",)]
    assert stored.read("log").count() == 4


def test_read_prunes_batches_without_requested_keys(spark, stored):
    df = stored.read(
        "rows", among=LookupTable.of_keys(table(spark, ROW_SCHEMA, [("a", 0)]))
    )
    assert sorted_rows(df) == [("a", 2)]
    assert all(stored.commits()[-1] in path for path in df.inputFiles())


def test_uncommitted_write_is_invisible_and_rejected_on_conflict(spark, stored):
    pending_batch = stored.begin()
    pending_batch.write(log=table(spark, ROW_SCHEMA, [("z", 9)]))
    assert stored.read("log").count() == 4
    assert not stored.unused_folders()

    stored.publish(log=table(spark, ROW_SCHEMA, [("y", 8)]))
    with pytest.raises(RuntimeError, match="Another job"):
        pending_batch.commit()
    assert stored.unused_folders() == [f"{stored.folder}/log/batch={pending_batch.id}"]


def test_compaction_preserves_rows_and_leaves_old_folders_unused(stored):
    before = [sorted_rows(df) for df in stored.read_together(*LAYOUT)]
    stored.compact()
    after = stored.read_together(*LAYOUT)
    assert [sorted_rows(df) for df in after] == before
    assert all(stored.commits()[-1] in path for df in after for path in df.inputFiles())
    unused_counts = Counter(folder.split("/")[-2] for folder in stored.unused_folders())
    assert unused_counts == dict.fromkeys([*LAYOUT, "_commits"], 2)


def test_exactly_one_concurrent_commit_succeeds(spark, stored):
    def try_commit(batch) -> bool:
        with suppress(RuntimeError):
            batch.commit()
            return True
        return False

    batches = [stored.begin() for _ in range(6)]
    committed_ids = [
        batch.id
        for batch, succeeded in zip(
            batches, run_concurrently(spark, try_commit, batches)
        )
        if succeeded
    ]
    assert len(committed_ids) == 1 and stored.commits()[2:] == committed_ids
