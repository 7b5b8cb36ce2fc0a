"""The command line runs a job over a folder of tables and writes its result."""

from rivulet.__main__ import all_jobs, jobs, main
from rivulet.plans import profiles


def test_list_names_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(all_jobs()) and {"flagship_filtered_batches", "live.flagship_filtered_batches", *jobs()} <= listed


def test_run_writes_the_result(spark, tmp_path):
    from conftest import data_dir

    out = str(tmp_path / "catalog")
    main(["stream_catalog", data_dir("sf0.01"), out])
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in profiles.stream_catalog(spark, data_dir("sf0.01")).collect()}
