"""Tests for the CLI and for resolving the shared output and checkpoint directories."""

from unittest.mock import Mock

import pytest

from tallymill.cli import build_parser, main
from tallymill.sources.workspace import resolve_output_folder, get_checkpoint_folder


def test_prints_job_result(spark, odd_dir, capsys):
    main(["top_words", odd_dir, "--k", "1"])
    assert "| the|" in capsys.readouterr().out


def test_saves_job_result(spark, odd_dir, tmp_path):
    main(
        [
            "approx_measure_quantiles",
            odd_dir,
            "--percentiles",
            "10",
            "90",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert {
        row.percentile for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {10, 90}


def test_options_match_job_signature():
    options = build_parser().parse_args(
        ["state_metric_report", "tables", "--out-dir", "store", "--write"]
    )
    assert (options.data_dir, options.out_dir, options.write, options.folder) == (
        "tables",
        "store",
        True,
        None,
    )
    assert "recommend_all" in build_parser().format_help()


def mock_cluster_session(conf):
    return Mock(
        conf=conf,
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )


def test_output_defaults_to_cluster_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_folder(session, None).startswith("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))
