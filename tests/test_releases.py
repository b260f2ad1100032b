"""Releases appear whole or not at all, and earlier ones stay readable."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans.loads import LoadError
from cohortscope.sources.releases import publish_release, read_release, release_manifests, row_changes

SCHEMA = "k int, n bigint, note string"


def test_a_stopped_release_leaves_the_one_before_it(spark):
    first = spark.createDataFrame([(1, 5, "a"), (2, 6, None)], SCHEMA)
    publish_release(first, "release_test", "rows.csv")
    broken = first.withColumn("note", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(PySparkException, match="stop"):
        publish_release(broken, "release_test", "rows.csv")
    assert [m["number"] for m in release_manifests(spark, "release_test")] == [1]
    assert read_release(spark, "release_test").count() == 2
    manifest = publish_release(first.limit(1), "release_test", "rows.csv")
    assert manifest["number"] == 2 and spark.read.csv(manifest["csv"], header=True).count() == 1
    assert spark.newSession().table("release_test").count() == read_release(spark, "release_test").count() == 1
    assert spark.table("release_test_previous").count() == read_release(spark, "release_test", back=1).count() == 2
    with pytest.raises(LookupError):
        read_release(spark, "release_test", back=2)


def test_row_changes(spark):
    old = spark.createDataFrame([(1, 5, "a"), (2, 6, None), (3, 7, "c")], SCHEMA)
    new = spark.createDataFrame([(1, 5, "b"), (2, 6, None), (4, 8, None)], SCHEMA)
    got = {tuple(r) for r in row_changes(old, new, ["k"], ["n"]).collect()}
    assert got == {(1, "changed", 5, 5), (2, "unchanged", 6, 6), (3, "removed", 7, None), (4, "added", None, 8)}


def test_flagship_release(spark, sf001, monkeypatch):
    rows = sorted(map(str, C.publish_flagship_release(spark, sf001).collect()))
    manifests = release_manifests(spark, C.FLAGSHIP_RELEASE)
    assert [m["number"] for m in manifests] == [2, 1]
    new, old = (read_release(spark, C.FLAGSHIP_RELEASE, back=b) for b in (0, 1))
    assert sorted(map(str, old.collect())) == sorted(map(str, C.export_mart(spark, sf001).collect()))
    assert {"added", "removed"} & {r.change for r in row_changes(old, new, ["year", "region", "age_group", "gender"], []).collect()}
    monkeypatch.setattr(C.L, "CENSUS_FILE", "depot/insee_population_enrichi_rev2026.csv")
    with pytest.raises(LoadError):
        C.publish_flagship_release(spark, sf001)
    assert release_manifests(spark, C.FLAGSHIP_RELEASE) == manifests
    monkeypatch.undo()
    assert sorted(map(str, C.publish_flagship_release(spark, sf001).collect())) == rows
