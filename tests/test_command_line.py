from farelake import __main__ as cli
from farelake import runs


def test_every_ready_made_job_is_listed(capsys):
    jobs = cli.available_jobs()
    assert {"full_refresh", "trips_enriched", "curated_trips", "stage_row_counts"} <= set(jobs)
    assert "trips_through" not in jobs
    assert all(fn.__module__ == runs.__name__ for fn in jobs.values())
    cli.main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs) and all(": " in line for line in out)
