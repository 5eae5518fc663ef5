import time

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillmark import session


def test_intermediate_results_use_shared_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    materialized = session.materialize(spark.range(5).select(F.expr("uuid()")))
    assert materialized.collect() == materialized.collect()
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert session.new_scratch_path(spark, "work").startswith(shared_dir)


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(session, "OBSERVATION_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    _, metrics = session.materialize_with_metrics(spark.range(5), total="sum(id)")
    assert metrics == {"total": 10}


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
