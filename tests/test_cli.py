import pytest

from indicator_mart.cli import main
from indicator_mart.sources.releases import Target
from indicator_mart.sources.tables import Warehouse
from tests.building import make_csv_text, make_feed_row
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def export(tmp_path) -> str:
    rows = [
        make_feed_row(time_period="2014", obs_value="20"),
        make_feed_row(obs_value="15"),
    ]
    path = tmp_path / "export.csv"
    path.write_bytes(make_csv_text(*rows, make_feed_row(time_period="FY2024")).encode())
    return str(path)


def test_load_query_revise_and_report(
    spark, export, target, tmp_path, awkward_dir, capsys
):
    assert main(["load", export, target]) == 0
    assert "Thailand" in capsys.readouterr().out
    assert main(["query", "period_change", target]) == 0
    assert "-25.0" in capsys.readouterr().out
    filter_args = ["--indicator", "CME_MRY0T4", "--year", "2014"]
    assert main(["query", "indicator_snapshot", target, *filter_args]) == 0
    assert "20.0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --year"):
        main(["query", "null_profile", target, "--year", "2014"])
    statement = "SELECT sum(value) FROM fact_observation JOIN dim_sex USING (sex_code)"
    assert main(["sql", target, statement]) == 0
    assert "35.0" in capsys.readouterr().out
    assert main(["revise", f"{awkward_dir}/obs_revisions.parquet", target]) == 0
    assert Warehouse.published(spark, target).fact.count() > 2

    output_dir = str(tmp_path / "reports")
    assert main(["report", target, output_dir, "--step-years", "2014", "2024"]) == 0
    trend_df = Target(spark, output_dir).current().read("period_change")
    assert collect_rows(trend_df.filter("year = 2024")) == [
        ("Thailand", 2024, 15.0, 20.0, -25.0)
    ]


def test_strict_load_failure_prints_reason_and_exits_nonzero(export, target, capsys):
    assert main(["load", export, target, "--strict"]) == 1
    assert "year (1)" in capsys.readouterr().err


def test_load_files_lists_rejected_files(export, target, small_dir, capsys):
    assert main(["load-files", export, target, "--lookups", small_dir]) == 0
    assert "record 3" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, small_dir, target, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "orphan_audit: " in capsys.readouterr().out
    save_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "query",
                "revision_history",
                small_dir,
                "--target",
                target,
                "--save",
                save_dir,
            ]
        )
        == 0
    )
    published_df = Target(spark, target).current().read("revision_history")
    assert spark.read.parquet(save_dir).count() == published_df.count() > 0
