"""Tests for the CLI and the storage of intermediate job results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from balancete import cli, session
from balancete.catalog import jobs
from balancete.statements import load_statement
from tests.support.compare import assert_matches_sql
from tests.support.tables import connect_duckdb


def test_all_jobs_are_listed_in_cli_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in jobs() if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_cli_passes_options_to_job(spark, tiny_dir, tmp_path, capsys):
    cli.main(["top_states", tiny_dir, "--count", "2", "--save", str(tmp_path / "top")])
    assert sorted(pq.read_table(tmp_path / "top")["place"].to_pylist()) == [1, 2]

    model = "tests.support.models:transcript_digest"
    cli.main(
        [
            "chat_completions",
            tiny_dir,
            str(tmp_path),
            "--model",
            model,
            "--max-tokens",
            "4321",
        ]
    )
    assert "4321" in capsys.readouterr().out
    assert (tmp_path / "chat_replies.parquet").is_dir()


def test_csv_export_handles_duplicate_column_names_and_arrays(
    spark, tiny_dir, tmp_path
):
    sql = "SELECT 1.5 AS n, 'a;b' AS N, array(1, 2) AS `São Paulo`"
    cli.main(
        ["run_user_sql", tiny_dir, "--sql", sql, "--csv", str(tmp_path / "export")]
    )
    (part_file,) = (tmp_path / "export").glob("*.csv")
    assert part_file.read_text(encoding="utf-8") == 'n;N_;São Paulo\n1.5;"a;b";[1, 2]\n'


def test_cli_exits_with_error_message_on_rejected_query(spark, tiny_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run_user_sql", tiny_dir, "--sql", "DROP TABLE notas_fiscais_itens"])
    assert "error: this is not one valid, read-only query" in capsys.readouterr().err


@pytest.mark.parametrize("name", ["apply_register_requests", "register_history"])
def test_jobs_recover_from_loss_of_all_shuffle_output(
    spark, rough_dir, despite_losses, name
):
    result = despite_losses(lambda: jobs()[name](spark, rough_dir))
    assert_matches_sql(result, connect_duckdb(rough_dir), load_statement(name))


def test_materialize_writes_to_shared_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    shared_dir = urlsplit(session.get_shared_dir(spark)).path
    assert files and all(shared_dir in path for path in files)


def make_fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert session.get_shared_dir(make_fake_session("yarn", conf)) == "hdfs:///shared"
    assert (
        Path(session.get_shared_dir(make_fake_session("local[2]", {}))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_session("yarn", {}))
