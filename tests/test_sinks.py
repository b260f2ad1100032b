"""CSV sinks, checked byte for byte, and the published table round trip."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.sources.csv_io import write_csv, write_csv_french
from cohortscope.sources.tables import materialize


def file_bytes(path):
    assert not glob.glob(os.path.join(os.path.dirname(path), "_*"))
    with open(path, "rb") as fh:
        return fh.read()


# Rows made up for the test: separators, quotes, padding, NULL and extreme numbers.
ROWS = [(2022, "a,b", ' "q" ', None, 10000000.0, 0.00001234, 1.5),
        (2023, "", "x;y", "z", 0.25, None, -2.0)]
SCHEMA = "year int, t1 string, t2 string, t3 string, big double, small double, neg double"


def test_plain_csv_bytes(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).orderBy("year")
    out = str(tmp_path / "plain.csv")
    write_csv(df, out)
    assert file_bytes(out).decode("utf-8") == (
        "year,t1,t2,t3,big,small,neg\n"
        '2022,"a,b"," ""q"" ",,10000000.0,0.00001234,1.5\n'
        '2023,"",x;y,z,0.25,,-2.0\n')


def test_french_csv_bytes(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).orderBy("year")
    out = str(tmp_path / "fr.csv")
    write_csv_french(df, out)
    data = file_bytes(out)
    assert data.startswith(b"\xef\xbb\xbf")
    assert data.decode("utf-8-sig") == (
        "year;t1;t2;t3;big;small;neg\n"
        '2022;a,b;" ""q"" ";;10000000,0;0,00001234;1,5\n'
        '2023;"";"x;y";z;0,25;;-2,0\n')


def test_a_stopped_write_leaves_no_file(spark, tmp_path):
    out = tmp_path / "stopped.csv"
    broken = spark.createDataFrame(ROWS, SCHEMA).withColumn("neg", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(PySparkException, match="stop"):
        write_csv(broken, str(out))
    assert not out.exists()
    write_csv(spark.createDataFrame(ROWS, SCHEMA), str(out))
    assert spark.read.csv(str(out), header=True).count() == 2
    with pytest.raises(FileExistsError):
        write_csv(spark.createDataFrame(ROWS, SCHEMA), str(out))
    write_csv(spark.createDataFrame([], SCHEMA), str(tmp_path / "empty.csv"))
    assert file_bytes(str(tmp_path / "empty.csv")) == b"year,t1,t2,t3,big,small,neg\n"


@pytest.mark.parametrize("report", [C.trend_etu_year_total, C.repartition_genre_oc_all, C.slice_report,
                                    C.final_indicators, C.comparaison_genre, C.women_share_with_imputed_gender])
def test_reports_follow_their_raw_tables(spark, sf001, tmp_path, report):
    """The same folder, with other rows in it, gives another report."""
    for name in ("etudiants", "insee_population_enrichi"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = sorted(map(str, report(spark, str(tmp_path)).collect()))
    whole = pq.read_table(tmp_path / "etudiants.parquet")
    pq.write_table(whole.slice(0, len(whole) // 4), tmp_path / "etudiants.parquet")
    after = sorted(map(str, report(spark, str(tmp_path)).collect()))
    fresh = tmp_path / "elsewhere"
    fresh.mkdir()
    for name in ("etudiants", "insee_population_enrichi"):
        shutil.copy(tmp_path / f"{name}.parquet", fresh)
    assert after != before
    assert after == sorted(map(str, report(spark, str(fresh)).collect()))


def test_published_table_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = materialize(df, "round_trip_test")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert spark.table("round_trip_test").count() == 2


def test_published_table_outlives_the_session_and_a_new_build_replaces_it(spark):
    materialize(spark.range(3), "replaced_test")
    materialize(spark.range(5), "replaced_test")
    assert spark.newSession().table("replaced_test").count() == 5
    materialize(spark.range(2).selectExpr("id AS other"), "replaced_test")
    assert spark.newSession().table("replaced_test").columns == ["other"]
