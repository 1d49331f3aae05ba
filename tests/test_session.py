"""Tests for temporary Spark configuration shared by overlapping context managers."""

from riskloom.session import unless_configured

CONFIG_KEY = "spark.riskloom.madeUpForTheTest"


def test_config_stays_set_until_last_context_exits(spark):
    first, second = (unless_configured(spark, {CONFIG_KEY: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "on"
    assert spark.conf.get(CONFIG_KEY, None) is None
