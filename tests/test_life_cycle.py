"""Test retention and cleanup of releases, materialized views and scratch data."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from indicator_mart import schemas
from indicator_mart.cli import main
from indicator_mart.codes import MORTALITY
from indicator_mart.plans import load, maintenance, reports
from indicator_mart.session import run_concurrently
from indicator_mart.sources.releases import Target
from indicator_mart.sources.scratch import (
    materialize,
    materialize_job_result,
    scratch_scope,
)
from indicator_mart.sources.tables import DataFolder
from tests import awkward_data
from tests.building import make_observation, make_table
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def two_years(own_session, tmp_path) -> DataFolder:
    facts = [(1, "A", MORTALITY, "_T", 2023, 7.0), (2, "A", MORTALITY, "_T", 2024, 5.0)]
    tables = {"stored_fact": facts, "stored_country": [("A", "Alpha")]}
    return DataFolder(
        own_session, awkward_data.write_data_folder(tmp_path / "data", tables)
    )


def test_expire_preserves_live_appended_and_unmanaged_directories(
    spark, target, capsys
):
    release_target = Target(spark, target)
    for name in ("00000000-full-0123456789abcdef", "2024-notes"):
        Path(target, name).mkdir(parents=True)
    for size in (1, 2):
        release_target.publish("numbers", spark.range(size))
    with release_target.new_release(appends=True) as release:
        release.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), release_target.new_release() as release:
        release.write("numbers", spark.range(4))
        raise KeyboardInterrupt
    assert main(["releases", target]) == 0
    assert capsys.readouterr().out.split()[::2] == [
        "failed",
        "replaced",
        "live",
        "live",
        "failed",
    ]

    for _ in range(2):
        assert [Path(skipped).name for skipped in release_target.expire()] == [
            "00000000-full-0123456789abcdef"
        ]
        assert list(release_target.states().values()) == ["failed", "live", "live"]
    assert release_target.read_appended("numbers").count() == 5
    assert Path(target, "2024-notes").exists()


@pytest.mark.parametrize("session", ["own_session", "unbroadcast"])
def test_revise_warehouse_ignores_null_keys_and_duplicates(
    request, session, two_years, target
):
    spark = request.getfixturevalue(session)
    revision_fields = dict(
        issued_at=datetime(2025, 1, 1),
        received_at=datetime(2025, 1, 2),
        withdrawn=False,
    )
    updates = [("", 3), ("A", None), (None, 4)]
    revision_rows = [
        make_observation(*update, revision_id=n, **revision_fields)
        for n, update in enumerate(updates)
    ] * 2
    warehouse = maintenance.revise_warehouse(
        two_years, make_table(spark, schemas.REVISIONS, revision_rows), target
    )
    fact_df = warehouse.fact.select("id", "country_code", "value")
    assert_same_rows(fact_df, [(1, "A", 7.0), (3, "", 3.0), (4, "A", None)])


def test_revises_empty_warehouse_without_broadcast(unbroadcast, empty_dir, target):
    revision_fields = dict(
        issued_at=datetime(2025, 1, 1),
        received_at=datetime(2025, 1, 2),
        withdrawn=False,
    )
    revisions_df = make_table(
        unbroadcast, schemas.REVISIONS, [make_observation("A", 8, **revision_fields)]
    )
    warehouse = maintenance.revise_warehouse(
        DataFolder(unbroadcast, empty_dir), revisions_df, target
    )
    assert collect_rows(warehouse.fact.select("id", "value")) == [(1, 8.0)]


def test_job_cleans_up_scratch_from_all_threads_and_keeps_result(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    intermediate_dfs = []

    def job():
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: materialize(spark.range(3), "step"))
        )
        return intermediate_dfs[0]

    with scratch_scope(spark):
        result_df = materialize_job_result(spark, job, "outcome")
        assert result_df.count() == 3 and not exists_on_disk(intermediate_dfs[0])
    assert not exists_on_disk(result_df)
