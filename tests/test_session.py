"""Test that the library's Spark settings never override the caller's."""

import pytest

from watchthrough.session import build_session, scoped_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    with scoped_settings(build_session(), {MAX_PARTITION_BYTES_KEY: "1g"}):
        assert build_session().conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_scoped_settings_are_reverted_after_exception(spark):
    unset_key = "spark.sql.autoBroadcastJoinThreshold"
    with pytest.raises(ZeroDivisionError), scoped_settings(
        spark, {MAX_PARTITION_BYTES_KEY: "1g", unset_key: "-1"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(unset_key, None),
    ) == ("64m", None)
