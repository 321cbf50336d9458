from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from starwake.jobs.publish import publish, publish_together
from starwake.sources import files, landing, scratch
from starwake.sources.parquet_table import ParquetTable, upsert_by_key
from starwake.sources.schemas import API_RESPONSES, REPO_SNAPSHOTS, WATCHLIST
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse
from tests.builders import snapshot, values


@pytest.mark.parametrize("location", [None, "", " "])
@pytest.mark.parametrize("opener", [Tables, Warehouse])
def test_missing_location_raises_clear_error(spark, opener, location):
    with pytest.raises(ValueError, match="No location"):
        opener(spark, location)


def test_externally_written_data_is_never_overwritten(spark, tmp_path):
    external_file = tmp_path / "watchlist.parquet"
    external_file.write_text("someone else's")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path), "watchlist")
    with pytest.raises(FileExistsError):
        ParquetTable(spark, str(tmp_path), WATCHLIST).overwrite(spark.range(1))
    assert external_file.read_text() == "someone else's"


def test_merged_files_stay_sorted_for_data_skipping(spark, table, tmp_path):
    target = ParquetTable(spark, str(tmp_path), REPO_SNAPSHOTS)
    updates = table(
        REPO_SNAPSHOTS, [snapshot(n * 37 % 101, n % 2, 0) for n in range(101)]
    )
    target.merge(updates, upsert_by_key(["repo_id", "snapshot_date"]))
    ids = [
        pq.ParquetFile(file).read()["repo_id"].to_pylist()
        for file in Path(target.path).glob("*/*.parquet")
    ]
    assert sum(map(len, ids)) == 101 and all(
        file_ids == sorted(file_ids) for file_ids in ids
    )


def test_scope_removes_only_its_own_scratch_folders(spark):
    outer = scratch.create_scratch_folder(spark, "outer")
    with scratch.scope():
        inner = scratch.create_scratch_folder(spark, "inner")
    remaining = files.list_names(
        spark, files.join(scratch.get_shared_root(spark), "starwake")
    )
    assert Path(outer).name in remaining and Path(inner).name not in remaining


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_database_exports_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "repositories.csv").write_text(
        "id,repo_id,name,full_name,description,language,created_at,collected_at\n"
        '1,5000000000,a,o/a," two\nlines, ""quoted"" \\",,2020-01-02 03:04:05.000006,\n'
        '2,7,b,o/b,"",Go,,\n'
    )
    (tmp_path / "releases.csv").write_text(
        "id,repo_id,release_tag,release_name,published_at,body_length,is_prerelease,collected_at\n1,7,v1,,,3,f,\n"
    )
    exports = landing.read_exports(spark, str(tmp_path))
    assert values(
        exports["repositories"], "repo_id", "description", "language", "created_at"
    ) == [
        (
            5_000_000_000,
            ' two\nlines, "quoted" \\',
            None,
            datetime(2020, 1, 2, 3, 4, 5, 6),
        ),
        (7, "", "Go", None),
    ]
    assert values(exports["releases"], "id", "is_prerelease") == [(1, False)]


def test_truncated_json_line_raises_instead_of_being_dropped(spark, tmp_path):
    # Synthetic JSON line, deliberately truncated.
    (tmp_path / "torn.json").write_text('{"requested_name": "o/a", "endpoint": "re')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read_landing_files(
            spark, str(tmp_path), API_RESPONSES, "json"
        ).collect()


def test_failed_publish_leaves_previous_outputs_readable(spark, tmp_path):
    publish_together(
        {"board": spark.range(3), "figures": spark.range(1)}, str(tmp_path)
    )
    failing_df = spark.range(9).selectExpr(
        "if(id = 7, raise_error('on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        publish_together(
            {"board": failing_df, "figures": spark.range(2)}, str(tmp_path)
        )
    assert [
        pq.read_table(tmp_path / f"{name}.parquet").num_rows
        for name in ("board", "figures")
    ] == [3, 1]
    assert publish(spark.range(5), str(tmp_path), "board").count() == 5
