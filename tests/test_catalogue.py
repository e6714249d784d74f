"""The job catalogue behind the command line."""

import inspect

from specimatch.jobs import catalogue


def test_every_job_takes_spark_and_a_tables_folder():
    jobs = catalogue()
    assert len(jobs) >= 60
    for name, fn in jobs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_unknown_option_is_refused(capsys):
    import pytest

    from specimatch.__main__ import main

    with pytest.raises(SystemExit):
        main(["code_decode", "--tables", "/nowhere", "--as-of", "now"])
    assert "takes no --as-of" in capsys.readouterr().err


def test_events_path_reaches_the_job(spark, odd, out_dir, capsys):
    import os

    from specimatch.__main__ import main
    from specimatch.plans.cohort_jobs import lab_event_ingest

    lab_event_ingest(spark, odd, output_dir=out_dir)
    main(["micro_extract", "--tables", odd, "--as-of", "2024-01-15 23:59:59",
          "--events-path", os.path.join(out_dir, "lab_events")])
    assert "micro_accession_nbr" in capsys.readouterr().out
