from types import SimpleNamespace

import pytest

from sheetmart.workspace import (
    SHARED_DIR_CONFIG_KEY,
    resolve_output_dir,
    get_shared_dir,
)


def make_unconfigured_session(master):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_each_run_gets_unique_output_dir_under_shared_dir(spark):
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get(SHARED_DIR_CONFIG_KEY)
    )
    assert resolve_output_dir(spark, "chosen", "job") == "chosen"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_raises_when_shared_dir_is_not_configured(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(make_unconfigured_session(master))


def test_local_mode_creates_and_reuses_shared_dir():
    spark = make_unconfigured_session("local[4]")
    assert (
        get_shared_dir(spark)
        == get_shared_dir(spark)
        == spark.sparkContext.getCheckpointDir()
    )
