"""Tests for table overwrites, appends and upserts."""

import uuid

import pyarrow.parquet as pq
import pytest

from review_trust.sources.appends import AppendTable
from review_trust.sources.commits import CommitLog
from review_trust.sources.stores import CatalogStore, FolderStore, replace_together
from review_trust.sources.upserts import KeyedTable
from tests.support.compare import assert_rows, data_files
from tests.support.faults import stopping

SCHEMA = "key string, value int"
INITIAL_ROWS = [(f"k{i}", i) for i in range(40)] + [(None, -1)]


@pytest.fixture(params=["parquet folder", "orc folder", "catalog"])
def store(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogStore(spark, f"spark_catalog.s{uuid.uuid4().hex}").create(
            str(tmp_path)
        )
    return FolderStore(spark, str(tmp_path / "not yet there"), request.param.split()[0])


@pytest.mark.parametrize("partition_by", [(), ["key"]])
def test_replace_overwrites_all_existing_rows(spark, configure, store, partition_by):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.replace("scores", spark.createDataFrame([("old", 1)], SCHEMA), partition_by)
    returned_df = store.replace(
        "scores", spark.createDataFrame([("new", 2)], SCHEMA), partition_by
    )
    for df in (returned_df, store.read("scores")):
        assert_rows(df.select("key", "value"), [("new", 2)])


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_names_that_escape_their_subdirectory(spark, tmp_path, name):
    with pytest.raises(ValueError):
        FolderStore(spark, str(tmp_path)).replace(name, spark.range(1))
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path)).add(name, spark.range(1))


def test_replace_together_raises_if_any_write_fails(spark, tmp_path):
    tables = {
        "fine": spark.range(1),
        "broken": spark.range(1).selectExpr("int(raise_error('no')) AS id"),
    }
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        replace_together(FolderStore(spark, str(tmp_path)), tables)


def test_append_is_idempotent_and_hides_incomplete_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.add("a", spark.range(1))
    table.add("a", spark.range(5))
    table.add("b", spark.range(10, 13))
    (tmp_path / "load=b" / "_SUCCESS").unlink()
    assert_rows(table.read(), [(0,)])
    table.add("b", spark.range(20, 21))
    assert_rows(table.read(), [(0,), (20,)])


def test_compaction_reduces_file_count_and_preserves_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    for load_id in range(4):
        table.add(load_id, spark.range(load_id * 8, load_id * 8 + 8))
    (tmp_path / "load=3" / "_SUCCESS").unlink()
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read(), zip(range(24)))

    table.add(0, spark.range(99))
    table.add(3, spark.range(24, 30))
    with stopping(CommitLog, "commit"):
        table.compact()
    assert_rows(table.read(), zip(range(30)))
    for _ in range(2):
        table.compact()
    assert len(table.read().inputFiles()) == 2 and table.loads() == list("0123")
    for df in (table.read(), spark.read.parquet(str(tmp_path)).select("id")):
        assert_rows(df, zip(range(30)))


def test_read_with_empty_load_list_returns_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    table.add("a", spark.range(1))
    assert_rows(table.read([]), [])


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], max_parts=3)
    table.upsert(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return table


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(200_000).selectExpr("id", "0 AS value"))
    files_before = data_files(tmp_path)
    table.upsert(spark.range(0, 200_000, 4000).selectExpr("1 AS value", "id"))
    files_after = data_files(tmp_path)
    assert files_before.items() <= files_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in files_after.keys() - files_before.keys()
        )
        == 50
    )
    assert_rows(table.read().groupBy("value").count(), [(0, 199_950), (1, 50)])


def test_readers_see_committed_snapshot_across_interrupted_upsert(spark, keyed):
    changes = [(None, 7), ("k1", None), ("new", 8)]
    snapshot_df = keyed.read()
    with stopping(CommitLog, "commit"):
        keyed.upsert(spark.createDataFrame(changes, SCHEMA), mark="second")
    assert_rows(keyed.read(), INITIAL_ROWS)
    assert keyed.last_mark() is None
    keyed.upsert(spark.createDataFrame(changes, SCHEMA), mark="second")
    assert_rows(keyed.read(), dict(INITIAL_ROWS + changes).items())
    assert_rows(snapshot_df, INITIAL_ROWS)
    assert keyed.last_mark() == "second"


def test_merging_parts_preserves_rows_and_skips_larger_older_part(spark, keyed):
    log = CommitLog(spark, keyed.folder)
    expected = dict(INITIAL_ROWS)
    [oldest_part] = log.latest()["parts"]
    for i, key in enumerate(["k1", "k2", "k1", "new", "k2"]):
        keyed.upsert(spark.sql(f"SELECT '{key}' AS key, {-i} AS value"), mark=i)
        expected[key] = -i
    assert len(log.latest()["parts"]) <= 3 and log.latest()["parts"][0] == oldest_part
    assert_rows(keyed.read(), expected.items())
    keys_df = spark.sql("VALUES ('k1'), (NULL), ('absent') AS keys(key)")
    assert_rows(keyed.read(matching=keys_df), [("k1", -2), (None, -1)])
    keyed.compact()
    assert len(log.latest()["parts"]) == 1 and keyed.last_mark() == 4
    assert_rows(keyed.read(), expected.items())


def test_rejects_mismatched_keys_and_conflicting_commits(spark, keyed):
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, keyed.folder, ["value"]).read()
    with pytest.raises(RuntimeError, match="Another writer"):
        CommitLog(spark, keyed.folder).commit({"version": 0})


def test_empty_upsert_initializes_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert table.read().columns == ["key", "value"]
    table.upsert(spark.createDataFrame(INITIAL_ROWS[:1], SCHEMA))
    assert_rows(table.read(), INITIAL_ROWS[:1])
