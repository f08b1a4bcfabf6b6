"""Session helpers."""

from __future__ import annotations

from tidemark.session import object_store_settings, use_utc


def test_object_store_settings():
    # Made-up endpoint and keys for the test.
    conf = object_store_settings("http://store:9000", "key", "secret", path_style=True, ssl=False)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
