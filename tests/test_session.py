"""Session helpers: shared folder resolution and the large-input profile."""

from encore.session import CHECKPOINT_CONF, LARGE_INPUT_SETTINGS, ensure_checkpoint_dir, scratch_path, shared_root


def test_scratch_paths_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/encore/job/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        assert root == configured.rstrip("/")


def test_checkpoints_land_under_the_shared_root(spark):
    ensure_checkpoint_dir(spark)
    folder = spark.sparkContext.getCheckpointDir()
    assert folder and shared_root(spark).split(":")[-1] in folder


def test_large_input_profile_keeps_adaptive_execution_in_charge():
    assert int(LARGE_INPUT_SETTINGS["spark.sql.shuffle.partitions"]) >= 1000
    assert LARGE_INPUT_SETTINGS["spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled"] == "true"
    assert LARGE_INPUT_SETTINGS["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
