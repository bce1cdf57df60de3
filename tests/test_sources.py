"""Export readers, validation and landing on small files written by the tests.

All file contents below are made up for the test.
"""

import gzip
import hashlib
import os

import pytest


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def write(path, text, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_published_versions_stay_readable(spark, tmp_path):
    from shipmart.sources.tables import publish, read_published

    first = publish(spark.range(3), str(tmp_path), "marts", "t")
    second = publish(spark.range(5), str(tmp_path), "marts", "t")
    publish(spark.range(1), str(tmp_path / "other"), "marts", "t")
    assert (first.count(), second.count(), read_published(spark, str(tmp_path), "marts", "t").count()) == (3, 5, 5)
