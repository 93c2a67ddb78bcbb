from pathlib import Path
from types import SimpleNamespace

import pytest

from indicator_mart.session import run_concurrently
from indicator_mart.sources import scratch
from indicator_mart.sources.releases import ReleaseNotFoundError, Target
from tests.comparing import assert_same_rows


def test_latest_release_supersedes_previous_releases(spark, target):
    folder = Target(spark, target)
    first = folder.publish("numbers", spark.range(3))
    folder.publish("numbers", spark.range(5))
    assert folder.current().read("numbers").count() == 5
    assert first.count() == 3, "a reader that started earlier is not disturbed"


def test_uncommitted_release_is_not_visible(spark, target):
    folder = Target(spark, target)
    with pytest.raises(KeyboardInterrupt), folder.new_release() as release:
        release.write("numbers", spark.range(3))
        raise KeyboardInterrupt
    with pytest.raises(ReleaseNotFoundError):
        folder.current()
    assert folder.publish("numbers", spark.range(4)).count() == 4
    assert folder.read_appended("numbers").count() == 4


def test_release_replay_is_idempotent(spark, target):
    folder = Target(spark, target)
    for number in (0, 1, 1):
        folder.publish("numbers", spark.range(number, number + 1), number)
    assert_same_rows(folder.read_appended("numbers"), [(0,), (1,)])


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    first, second = (scratch.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert Path(first).parent == Path(checkpoint_dir or Path(second).parent)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
