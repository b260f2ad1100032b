"""CSV files on storage: lenient and strict loads, encoding fallback, dataset discovery.

Every file below is made up for the test.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from cohortscope.sources.csv_io import (load_csv_lenient, load_csv_strict, load_datasets,
                                        read_csv_with_fallback)

GEO_SCHEMA = StructType([StructField("department_code", StringType()),
                         StructField("department_name", StringType()),
                         StructField("is_drom", IntegerType())])


def write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


def test_lenient_load_drops_malformed_rows(spark, tmp_path):
    f = write(tmp_path / "geo" / "geo.csv",
              b'department_code,department_name,is_drom\n01, "Ain, nord" ,0\n2A,Corse,oui\n'
              b'971,Guadeloupe,1\n972,Martinique\nNULL,,0\n')
    out = load_csv_lenient(spark, f, GEO_SCHEMA, "geo_lenient_test")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("01", "Ain, nord", 0), ("971", "Guadeloupe", 1), (None, None, 0)], key=str)


def test_strict_load_aborts_and_keeps_the_previous_table(spark, tmp_path):
    good = write(tmp_path / "good" / "c.csv", b"department_code,department_name,is_drom\n01,Ain,0\n")
    load_csv_strict(spark, good, GEO_SCHEMA, "geo_strict_test")
    bad = write(tmp_path / "bad" / "c.csv", b"department_code,department_name,is_drom\n01,Ain,0\n02,Aisne,x\n")
    with pytest.raises(Exception):
        load_csv_strict(spark, bad, GEO_SCHEMA, "geo_strict_test")
    assert [tuple(r) for r in spark.table("geo_strict_test").collect()] == [("01", "Ain", 0)]


def test_encoding_fallback(spark, tmp_path):
    text = "region,n\nÎle-de-France,3\nRéunion,4\n"
    latin = write(tmp_path / "l" / "a.csv", text.encode("latin-1"))
    utf8 = write(tmp_path / "u" / "a.csv", text.encode("utf-8"))
    df, enc = read_csv_with_fallback(spark, latin)
    assert enc == "ISO-8859-1" and {r.region for r in df.collect()} == {"Île-de-France", "Réunion"}
    df, enc = read_csv_with_fallback(spark, utf8)
    assert enc == "UTF-8" and df.where(F.col("n") == 4).first().region == "Réunion"
    replaced = write(tmp_path / "r" / "a.csv", "region,n\nR\ufffdunion é,4\n".encode())
    df, enc = read_csv_with_fallback(spark, replaced)
    assert enc == "UTF-8" and df.first().region == "R\ufffdunion é"


def test_dataset_discovery(spark, tmp_path):
    write(tmp_path / "a" / "etu.csv", b"x,y\n1,2\n")
    write(tmp_path / "b" / "insee.csv", b"x,y\n3,4\n")
    schema = StructType([StructField("x", IntegerType()), StructField("y", IntegerType())])
    frames, missing = load_datasets(spark, [str(tmp_path / "a"), str(tmp_path / "b")],
                                    required=["etu", "insee"], optional=["summary"],
                                    schemas={"etu": schema, "insee": schema, "summary": schema})
    assert missing == ["summary"]
    assert frames["etu"].count() == 1 and frames["insee"].count() == 1
    assert frames["summary"].count() == 0 and frames["summary"].columns == ["x", "y"]
    frames, missing = load_datasets(spark, [str(tmp_path / "a")], required=["etu", "insee"],
                                    schemas={"etu": schema, "insee": schema})
    assert missing == ["insee"] and frames["etu"].count() == 0
