"""Delivered files held as raw lines: decoding, CSV fields, loads and ingestion.

Every line below is made up for the test.
"""

import csv
import io

from pyspark.sql import functions as F

from cohortscope.plans import loads as L
from cohortscope.sources.landing import decoded_lines, inventory, split_csv, well_formed_csv

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, raw binary"


def lines_frame(spark, files):
    rows, i = [], 0
    for name, lines in files.items():
        for n, raw in enumerate(lines, start=1):
            i += 1
            rows.append((i, name, n, bytearray(raw)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


WELL_FORMED = ['a,b,c', '"x, y",z,', ',,', '"say ""hi""",2,3', 'Île,"Côte d\'Azur",NULL', 'one']


def test_split_matches_python_csv_reader(spark):
    df = spark.createDataFrame([(t,) for t in WELL_FORMED], "t string")
    got = [r[0] for r in df.select(split_csv(F.col("t"), trim=False, quoted_empty_is_null=False)).collect()]
    for text, fields in zip(WELL_FORMED, got):
        want = next(csv.reader(io.StringIO(text)))
        want = [None if (w in ("", "NULL") and f'"{w}"' not in text) else w for w in want]
        assert fields == want, text


def test_split_trims_and_nulls(spark):
    df = spark.createDataFrame([(' 01 , "Nom, avec virgule" ,NULL, "",  ',)], "t string")
    assert df.select(split_csv(F.col("t"))).first()[0] == ["01", "Nom, avec virgule", None, None, None]


def test_decoding_bom_crlf_and_latin1(spark):
    files = {
        "exports/a_utf8sig.csv": ["﻿user_id,region\r".encode(), "u1,Île-de-France\r".encode()],
        "exports/b_latin1.csv": ["user_id,region".encode(), "u2,Île-de-France".encode("latin-1")],
    }
    lines = lines_frame(spark, files)
    got = {(r.file_name, r.line_no): (r.text, r.encoding) for r in decoded_lines(lines).collect()}
    assert got[("exports/a_utf8sig.csv", 1)] == ("user_id,region", "UTF-8")
    assert got[("exports/a_utf8sig.csv", 2)] == ("u1,Île-de-France", "UTF-8")
    assert got[("exports/b_latin1.csv", 2)] == ("u2,Île-de-France", "ISO-8859-1")
    inv = {r.file_name: r for r in inventory(lines).collect()}
    assert inv["exports/a_utf8sig.csv"].has_bom and inv["exports/a_utf8sig.csv"].crlf
    assert inv["exports/b_latin1.csv"].encoding == "ISO-8859-1"
    assert inv["exports/a_utf8sig.csv"].header == "user_id,region"
    assert inv["exports/b_latin1.csv"].kind == "students" and inv["exports/b_latin1.csv"].data_lines == 1


GEO = [b"department_code,department_name,region_code,region_name,is_drom,drom_group",
       b"01,Ain,84,Auvergne-Rhone-Alpes,0,NULL",
       b'2A,"Corse, Sud",94,Corse,0,',
       b"45,Loiret-Court,24",
       b"2B,Haute,94,Corse,0,,extra",
       b"971,Guadeloupe,01,Guadeloupe,1,DROM",
       b"972,Martinique,02,Martinique,oui,DROM",
       b"NULL,Sans code,11,Ile-de-France,0,"]


def test_geography_load_skips_malformed_lines(spark):
    res = L.load_geo_reference(lines_frame(spark, {L.GEO_FILE: GEO}), target="geo_test")
    rows = sorted(res.rows.collect(), key=lambda r: str(r.department_code))
    assert res.ok and res.n_lines == 7 and res.n_rejected == 3
    assert [tuple(r) for r in rows] == [
        ("01", "Ain", "84", "Auvergne-Rhone-Alpes", 0, None),
        ("2A", "Corse, Sud", "94", "Corse", 0, None),
        ("971", "Guadeloupe", "01", "Guadeloupe", 1, "DROM"),
        (None, "Sans code", "11", "Ile-de-France", 0, None)]


def census_line(year="2023", code="01", extra=None):
    fields = [year, code, "Ain"] + ["10"] * 18 + ["84", "Auvergne-Rhône-Alpes", "0", "NULL"]
    if extra is not None:
        fields[3] = extra
    return ",".join(fields).encode()


def test_census_load_is_all_or_nothing(spark):
    header = b"year,department_code,..."
    good = lines_frame(spark, {L.CENSUS_FILE: [header, census_line(), census_line(code=" 02 ")]})
    res = L.load_census_strict(good, target="census_test")
    assert res.ok and res.rows.count() == 2
    assert res.rows.where("department_code = '02'").first().ensemble_0_19 == 10
    for bad in (census_line(extra="12 345"), census_line(extra="oui"), census_line()[:-5],
                census_line() + b",x"):
        lines = lines_frame(spark, {L.CENSUS_FILE: [header, census_line(), bad]})
        res = L.load_census_strict(lines, target="census_test")
        assert not res.ok and res.rows is None and res.n_rejected == 1
    assert spark.table("census_test").count() == 2


def test_ingestion_is_restartable(spark, tmp_path):
    files = {"exports/p/one.csv": [
        b"user_id,path_category_name,age_group,gender,region,year_path_started",
        b"U-1, Data,25-29 ans,NULL,Bretagne,2024",
        b'U-2,Data,30-34 ans,,"Grand Est",2025 ',
        b"U-3,Data,25-29 ans,F",
        b"U-1, Data,25-29 ans,NULL,Bretagne,2024"]}
    lines = lines_frame(spark, files)
    state = str(tmp_path / "state")
    stored, quarantine = L.ingest_student_exports(lines, state)
    first = sorted(tuple(r) for r in stored.select("line_no", "user_id", "path_category_name",
                                                  "gender", "region", "year_path_started").collect())
    assert first == [(2, "U-1", " Data", None, "Bretagne", "2024"),
                     (3, "U-2", "Data", None, "Grand Est", "2025 "),
                     (5, "U-1", " Data", None, "Bretagne", "2024")]
    assert [r.line_no for r in quarantine.collect()] == [4]
    again, quarantine2 = L.ingest_student_exports(lines, state)
    assert again.count() == 3 and quarantine2.count() == 1


def test_long_and_malformed_fields(spark):
    long = '"' + 'a""b,' * 200_000 + '"'
    lines = ['"U1"junk,b', long + ",q", '"a\x85b",c', '"open,b']
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = df.select(split_csv(F.col("t"), trim=False, quoted_empty_is_null=False),
                    well_formed_csv(F.col("t"), trim=False)).collect()
    assert [r[0][0] for r in got] == ['"U1"junk', 'a"b,' * 200_000, "a\x85b", '"open']
    assert [r[1] for r in got] == [False, True, True, False]


def test_one_carriage_return_goes_and_invalid_text_is_null(spark):
    files = {"depot/a.csv": [b"\xef\xbb\xbfh,i\r\r", b"\xe9,b"]}
    got = decoded_lines(lines_frame(spark, files), "UTF-8").orderBy("line_no").select("text").collect()
    assert [r[0] for r in got] == ["h,i\r", None]
    assert inventory(lines_frame(spark, files)).first()["header"] == "h,i\r"


def test_lenient_load_skips_and_strict_load_refuses_broken_lines(spark):
    good, bad = b"01,Ain,84,Rhone,0,", [b"0\xe9,Ain,84,Rhone,0,", b'"02"x,Aisne,32,Nord,0,']
    geo = L.load_geo_reference(lines_frame(spark, {L.GEO_FILE: [b"header", good, *bad]}))
    assert geo.n_rejected == 2 and geo.rows.count() == 1
    cells = b",".join([b"2024", b"01", b"Ain", *[b"1"] * 18, b"84", b"Rhone", b"0", b""])
    for line in (b"\xe9" + cells, cells.replace(b"Ain", b'"Ain"x')):
        assert not L.load_census_strict(lines_frame(spark, {L.CENSUS_FILE: [b"header", cells, line]})).ok


def test_merge_follows_both_sources(spark, tmp_path):
    columns = ["user_id", "path_category_name", "age_group", "gender", "region", "year_path_started"]
    schema = "user_id string, path_category_name string, age_group string, gender string, region string, year_path_started {}"

    def learners(ids, year, kind):
        rows = [(i, "Data", "30-34 ans", None if i == "U-1" else "F", "Bretagne", year) for i in ids]
        return spark.createDataFrame(rows, schema.format(kind))

    root, new = str(tmp_path / "merged"), learners(["U-3", "U-huge"], "2024", "string")
    new = new.withColumn("year_path_started",
                         F.when(F.col("user_id") == "U-huge", "20240000000").otherwise(F.col("year_path_started")))
    for staged in (["U-1"], ["U-1", "U-2"], ["U-1", "U-2"]):
        merged = L.merge_into_staging(learners(staged, 2024, "int"), new, root)
        assert sorted(r[0] for r in merged.select(*columns).collect()) == sorted([*staged, "U-3"])
