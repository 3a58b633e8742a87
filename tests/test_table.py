from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from reelrank.sources.folders import HadoopPath
from reelrank.sources.table import PAGE_SIZE, Table, replace_by_key
from tests.compare import assert_rows

SCHEMA = "key INT, value STRING"


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS rows(key, value)"
    )


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "a log, oddly named"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    path = str(tmp_path / "keyed")
    return Table(
        spark,
        path,
        SCHEMA,
        replace_by_key("key"),
        visible="value IS NOT NULL",
        fold_after=3,
    )


def test_unwritten_table_is_empty(log):
    assert log.read().columns == ["key", "value"]
    assert_rows(log.read(), [])


def test_append_keeps_duplicate_rows_and_is_idempotent_per_label(log, rows):
    for label in ("monday", "tuesday", "monday"):
        log.append(rows("(1, 'a')"), label)
    assert_rows(log.read(), [(1, "a"), (1, "a")])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(log, rows):
    log.seed(rows("(1, 'old')"))
    failing_df = rows("(1, 'new'), (2, 'new')").filter(
        "assert_true(key = 1, 'disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        log.replace(failing_df, "update")
    assert_rows(log.read(), [(1, "old")])

    log.replace(rows("(1, 'new')"), "update")
    log.seed(rows("(1, 'old')"))
    assert_rows(log.read(), [(1, "new")])


def test_uncommitted_files_are_ignored(log, rows):
    log.append(rows("(1, 'a')"), "first")
    rows("(2, 'lost')").write.parquet(f"{log.path}/00000002.00000002.0badf00d.second")
    assert_rows(log.read(), [(1, "a")])

    log.append(rows("(2, 'b')"), "second")
    assert_rows(log.read(), [(1, "a"), (2, "b")])


def test_reads_have_snapshot_isolation(log, rows):
    log.seed(rows("(1, 'old')"))
    snapshot = log.read()
    log.replace(rows("(1, 'new')"), "update")
    assert_rows(snapshot, [(1, "old")])
    assert_rows(log.read(before="update"), [(1, "old")])


def test_updates_and_deletes_survive_compaction(keyed, rows):
    keyed.seed(rows("(0, 'kept'), (1, 'doomed'), (1, 'doomed too')"))
    expected = {0: "kept"}
    for step in range(8):
        key, value = (1, None) if step == 3 else (2 + step % 3, f"v{step}")
        keyed.append(
            rows(f"({key}, {repr(value) if value else 'string(NULL)'})"), f"step-{step}"
        )
        expected[key] = value

    assert_rows(
        keyed.read(), [(key, value) for key, value in expected.items() if value]
    )
    active_dirs = {Path(file).parent.name for file in keyed.read().inputFiles()}
    recovery_dirs = {
        Path(file).parent.name for file in keyed.read(before="step-7").inputFiles()
    }
    superseded_dirs = {Path(folder).name for folder in keyed.superseded_folders()}
    assert len(active_dirs) <= 4
    assert superseded_dirs and not superseded_dirs & (active_dirs | recovery_dirs)


def test_write_is_rejected_after_concurrent_commit(log, rows, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        log.append(rows("(2, 'rival')"), "rival")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="meanwhile"):
        log.replace(rows("(1, 'slow')"))
    assert_rows(log.read(), [(2, "rival")])


def test_update_from_stale_snapshot_is_rejected(log, rows):
    def transform_with_concurrent_append(snapshot):
        log.append(rows("(2, 'rival')"), "rival")
        return snapshot

    log.seed(rows("(1, 'old')"))
    with pytest.raises(RuntimeError, match="meanwhile"):
        log.update(transform_with_concurrent_append)
    assert_rows(log.read(), [(1, "old"), (2, "rival")])


def test_repeated_operation_is_reapplied_only_after_intervening_commit(log, rows):
    for operation in ("first", "first", "second", "first"):
        log.replace(rows(f"(1, '{operation}')"), log.label_for(operation))
    assert list(log.labels()) == ["first-3", "second-2", "first-1"]


def test_full_compaction_drops_tombstones(keyed, rows):
    keyed.seed(rows("(1, 'a'), (2, 'b'), (3, 'c')"))
    for key in (1, 2):
        keyed.append(rows(f"({key}, string(NULL))"), f"delete-{key}")
    assert_rows(keyed.spark.read.parquet(*keyed.read().inputFiles()), [(3, "c")])


def test_write_lists_bounded_number_of_files_after_many_batches(log, rows, monkeypatch):
    batch = rows("(1, 'a')")
    list_names = HadoopPath.names
    listed_entries = []
    first_files = log.append(batch, "batch-0").inputFiles()
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", lambda _, folder: Path(folder).mkdir()
        )
        for batch_id in range(1, 300):
            log.append(batch, f"batch-{batch_id}")

    def list_and_record(folder):
        listed_entries.extend(entries := list_names(folder))
        return entries

    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "names", list_and_record)
        log.append(batch, "batch-0")
        log.append(batch, "batch-300")
    assert len(listed_entries) <= 2 * PAGE_SIZE
    assert log.version() == 301
    assert_rows(log.read(), [(1, "a")] * 2)
    assert set(first_files) <= set(log.read().inputFiles())


def test_label_with_path_traversal_is_rejected(log, rows):
    with pytest.raises(ValueError, match="label"):
        log.append(rows("(1, 'a')"), "../elsewhere")
