import inspect
from pathlib import Path

import pandas as pd

from hireledger.cli import main, discover_queries
from hireledger.functions.times import run_date_or_today
from tests.small_business import write_feeds


def test_runs_jobs_and_queries_their_output_with_sql(spark, tmp_path, capsys):
    raw = write_feeds(tmp_path / "raw")
    output = str(tmp_path / "output")
    rentals = f"{raw}/rental_transactions"
    today = run_date_or_today()
    assert main(["user-job", f"{raw}/users/users.csv", rentals, output]) == 0
    assert (
        min(Path(output, "user_transaction_summary").glob("date=*")).name
        >= f"date={today}"
    )
    assert (
        main(
            [
                "fleet-job",
                f"{raw}/vehicles",
                f"{raw}/locations",
                rentals,
                output,
                "--run-date",
                "2024-01-08",
            ]
        )
        == 0
    )

    assert (
        main(
            [
                "sql",
                output,
                "top-location",
                "--run-date",
                "2024-01-08",
                "--database",
                "by_jobs",
            ]
        )
        == 0
    )
    assert "Airport" in capsys.readouterr().out
    statement = "SELECT email FROM by_jobs.top_users_by_spending ORDER BY total_spending DESC LIMIT 1;"
    assert (
        main(
            ["sql", output, statement, "--database", "by_jobs", "--save", str(tmp_path)]
        )
        == 0
    )
    (result_file,) = (tmp_path / "result").glob("*.csv")
    assert pd.read_csv(result_file).email.tolist() == ["ann@example.com"]


def test_refresh_prints_overview_and_records_run_history(spark, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                write_feeds(tmp_path / "raw"),
                str(tmp_path / "output"),
                "--database",
                "daily",
            ]
        )
        == 0
    )
    assert "vehicle_type_performance" in capsys.readouterr().out
    assert main(["history", str(tmp_path / "output")]) == 0
    assert capsys.readouterr().out.count("succeeded") == 6


def test_failure_logs_error_notifies_and_returns_exit_code_one(spark, tmp_path, caplog):
    raw = write_feeds(tmp_path / "raw", users="user_id\nu1\n")
    notifier = f"sh -c 'cat > {tmp_path}/$0'"
    paths = [f"{raw}/users", f"{raw}/rental_transactions", str(tmp_path / "output")]
    assert main(["user-job", *paths, "--on-failure", notifier]) == 1
    assert "lacks the required columns" in caplog.text
    assert "lacks the required columns" in (tmp_path / "user_job").read_text()


def test_named_query_accepts_parameters(spark, awkward_dir, capsys):
    assert (
        main(
            [
                "query",
                "vehicle_utilization",
                awkward_dir,
                "--set",
                "year=2031",
                "--rows",
                "3",
            ]
        )
        == 0
    )
    assert "2031-01-01" in capsys.readouterr().out


def test_list_prints_every_query_with_its_summary(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    for name, query in discover_queries().items():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
        assert name in listing and query.__doc__.splitlines()[0] in listing


def test_list_with_query_name_prints_full_docstring(capsys):
    for name, query in discover_queries().items():
        assert main(["list", name]) == 0
        _, description = capsys.readouterr().out.split("\n", 1)
        assert description.split() == query.__doc__.split()


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
