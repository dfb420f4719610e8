import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest

from stargauge.session import CHECKPOINT_DIR, output_folder, shared_dir
from stargauge.sources.archive import read_items, read_ratings
from stargauge.sources.files import Folder
from stargauge.sources.stages import StagedRun
from stargauge.sources.store import Table
from stargauge.sources.tables import create_local_dataframe, write_results
from tests.support import assert_rows, interrupt_commit


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id BIGINT, name STRING")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"))


def test_archive_readers_support_gzip_and_custom_separator(spark, tmp_path):
    (tmp_path / "ratings.dat.gz").write_bytes(
        gzip.compress(b"1::2::3.5::4\r\nheader\r\n5::6::1::8")
    )
    (tmp_path / "movies.dat").write_text(
        '2;"Open quote (1995);A;B\nx;Bad (2000);A\n', encoding="utf-8"
    )
    assert_rows(
        read_ratings(spark, str(tmp_path / "ratings.dat.gz")),
        [(1, 2, 3.5, 4), (5, 6, 1.0, 8)],
    )
    assert_rows(
        read_items(spark, str(tmp_path / "movies.dat"), sep=";"),
        [(2, '"Open quote (1995)', "A;B")],
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_write_results_round_trips_and_never_overwrites(
    spark, frame, tmp_path, file_format
):
    rows = [(1, 'The "Quoted", Film'), (2, None)]
    write_results({"titles": frame(*rows)}, str(tmp_path), file_format)
    reader = (
        spark.read.format(file_format)
        .schema("id BIGINT, name STRING")
        .options(header=True, escape='"')
    )
    assert_rows(reader.load(str(tmp_path / "titles")), rows)
    with pytest.raises(Exception, match="already exists"):
        write_results({"titles": frame()}, str(tmp_path), file_format)


def test_replace_preserves_earlier_snapshots(table, frame):
    assert not table.exists() and table.properties == {}
    snapshot_df = table.replace(frame((1, "a"), (1, "a")), run=1).read()
    table.replace(table.read().limit(1).union(frame((2, "b"))), run=2)
    assert_rows(snapshot_df, [(1, "a"), (1, "a")])
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    assert (table.count(), table.properties) == (2, {"run": 2})


def test_interrupted_write_leaves_table_unchanged(table, frame):
    with interrupt_commit(table.path):
        table.replace(frame((0, "lost")))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame((1, "a")))
    with interrupt_commit(table.path):
        table.upsert(frame((1, "lost")), ["id"])
    assert_rows(table.append(frame((2, "b"))).read(), [(1, "a"), (2, "b")])


def test_upserts_apply_in_order_and_are_compacted(table, frame):
    expected = {1: "base", 2: "base", None: "base", -1: "base"}
    table.replace(frame(*expected.items()))
    for changes in (
        {1: "first", 3: "first"},
        {1: "second", None: "second"},
        {},
        {3: None},
        {2: "last"},
    ):
        table.upsert(frame(*changes.items()), ["id"])
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert table.count() == len(expected)

    active_dirs = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_dirs) == 2
    assert {str(path) for path in Path(table.path).glob("v*")} - set(
        table.superseded()
    ) == active_dirs


def test_small_upserts_do_not_rewrite_a_large_table(table, frame):
    base_files = set(
        table.replace(frame(*[(key, "base") for key in range(100)])).read().inputFiles()
    )
    for key in range(20):
        table.upsert(frame((key, "changed")), ["id"])
    assert base_files < set(table.read().inputFiles()) and table.count() == 100


def test_writes_with_mismatched_keys_or_schema_are_rejected(table, frame):
    table.replace(frame((1, "a"))).upsert(frame((1, "b")), ["id"])
    with pytest.raises(ValueError, match="keyed"):
        table.append(frame((1, "c")))
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(frame((1, "c")), ["name"])
    with pytest.raises(ValueError, match="columns"):
        table.upsert(frame((1, "c")).drop("name"), ["id"])


def test_publish_text_never_overwrites(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "première"


def test_stages_are_rebuilt_only_when_inputs_or_parameters_change(
    spark, frame, tmp_path
):
    source = tmp_path / "input"
    source.write_text("one")
    build = Mock(return_value={"result": frame((1, "a"))})

    def run_and_count_builds(seed):
        StagedRun(spark, str(tmp_path / "out"), [str(source)], seed=seed).stage(
            ["result"], build
        )
        return build.call_count

    assert [
        run_and_count_builds(1),
        run_and_count_builds(1),
        run_and_count_builds(2),
    ] == [1, 1, 2]
    source.write_text("changed")
    assert run_and_count_builds(2) == 3


def test_output_folder_defaults_to_unique_path_under_shared_dir(spark):
    assert output_folder(spark, None, "job").startswith(spark.conf.get(CHECKPOINT_DIR))
    assert output_folder(spark, None, "job") != output_folder(spark, None, "job")
    assert output_folder(spark, "/chosen", "job") == "/chosen"


def test_shared_dir_must_be_configured_on_a_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_dir(mock_spark)


@pytest.mark.parametrize(
    ("setting", "changes"),
    [("hdfs://main/scratch/", 0), ("/scratch", 0), ("/other", 1)],
)
def test_checkpoint_dir_is_updated_only_when_config_differs(setting, changes):
    mock_spark = Mock(**{"conf.get.return_value": setting})
    mock_spark.sparkContext.getCheckpointDir.return_value = "hdfs://main/scratch/0123"
    assert shared_dir(mock_spark) == setting
    assert mock_spark.sparkContext.setCheckpointDir.call_count == changes
