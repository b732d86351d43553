"""Tests for the command-line interface."""

from arcloom.cli import main


def test_convert_and_export_round_trip(spark, tmp_path):
    text = '*Vertices 2\n1 "a"\n2 "b"\n*Arcs\n1 2 0.5\n'
    (tmp_path / "in").write_text(text)
    source, manifest, vertices, edges, output = (
        f"{tmp_path}/{n}" for n in "in m v e out".split()
    )

    assert main(["convert", source, manifest, vertices, edges], spark) == 0
    assert main(["verify", manifest], spark) == 0
    assert main(["export", manifest, output], spark) == 0
    assert (tmp_path / "out").read_text() == text


def test_invalid_input_returns_exit_code_1(spark, tmp_path, capsys):
    (tmp_path / "in").write_text("1 2")

    assert main(["validate", f"{tmp_path}/in", f"{tmp_path}/report"], spark) == 1
    assert "ORPHAN_LINE" in capsys.readouterr().out
    assert main(["convert-folder", f"{tmp_path}/absent", f"{tmp_path}/out"], spark) == 1
    assert f"Cannot open file {tmp_path}/absent" in capsys.readouterr().err
    assert main(["convert-tree", f"{tmp_path}/absent", f"{tmp_path}/out"], spark) == 1


def test_run_writes_builtin_job_result(spark, odd_dir, tmp_path):
    command = [
        "run",
        "publish_graph",
        odd_dir,
        f"{tmp_path}/result",
        "--store",
        f"{tmp_path}/g",
    ]

    assert main(command, spark) == 0
    assert (tmp_path / "g" / "manifest.json").is_file()
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
