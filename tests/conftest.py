"""Shared Spark session and configuration fixtures."""

import pytest

from fundloom.session import build_session, settings_unless_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        patch.setenv(
            "JAVA_TOOL_OPTIONS",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        patch.setenv("SPARK_DRIVER_MEMORY", "4g")
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def many_splits(spark):
    """Reduce the file split size so that small inputs span multiple splits, as large ones would."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["one_split", "many_splits"])
def spans_splits(request):
    """Run a test with both the single-split and multi-split plans. Return true for the multi-split run."""
    if request.param == "many_splits":
        request.getfixturevalue("many_splits")
    return request.param == "many_splits"


@pytest.fixture
def large_files(spark):
    """Lower the size thresholds so that files of a few kilobytes span multiple splits and exceed one partition."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "2k",
    }
    with settings_unless_set(spark, settings):
        yield
