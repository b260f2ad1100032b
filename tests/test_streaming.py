"""Streaming jobs equal the batch models whatever the batching, and survive a restart."""

import os

import pytest
from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans import models as M
from cohortscope.streaming import students as S


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory, odd):
    """The odd student table cut into eight files that are streamed one per batch."""
    raw = C.raw_students(spark, odd)
    root = str(tmp_path_factory.mktemp("student-files"))
    parts = raw.withColumn("__part", F.abs(F.hash("user_id", "loaded_at")) % 8)
    for i in range(8):
        parts.where(F.col("__part") == i).drop("__part").write.parquet(f"{root}/all/part={i}")
    return raw, root


def files(root, parts):
    return f"{root}/all/part={{{','.join(str(p) for p in parts)}}}"


def test_staging_append_equals_batch(spark, split_source, tmp_path):
    raw, root = split_source
    stream = S.student_stream(spark, f"{root}/all/*", raw.schema, max_files_per_trigger=1)
    out = S.stream_staging_append(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert rows(out) == rows(M.stg_etudiants(raw))


def test_profile_counts_restart_without_double_counting(spark, split_source, tmp_path):
    raw, root = split_source
    ck, table = str(tmp_path / "ck"), str(tmp_path / "table")
    first = S.student_stream(spark, files(root, range(4)), raw.schema, max_files_per_trigger=1)
    S.stream_profile_counts(first, table, ck)
    everything = S.student_stream(spark, f"{root}/all/*", raw.schema, max_files_per_trigger=2)
    S.stream_profile_counts(everything, table, ck)
    again = S.stream_profile_counts(everything, table, ck)
    assert rows(again) == rows(M.fct_profil_sociodem(M.stg_etudiants(raw)))


def test_monthly_volume_equals_batch(spark, split_source, tmp_path):
    raw, root = split_source
    stream = S.student_stream(spark, f"{root}/all/*", raw.schema, max_files_per_trigger=3)
    got = S.stream_monthly_load_volume(stream, str(tmp_path / "t"), str(tmp_path / "ck"))
    h = M.harmonize_students(raw)
    want = (h.groupBy(F.date_trunc("month", "loaded_at").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(M.student_reject_reason().isNull()).alias("n_kept")))
    assert rows(got) == rows(want)
    assert len([n for n in os.listdir(tmp_path / "t") if n.startswith("version=")]) <= 2


def test_flagship_stream_equals_batch_after_restart(spark, split_source, tmp_path):
    raw, root = split_source
    cells = C.cells(spark, _census_dir())
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    first = S.student_stream(spark, files(root, [0, 3, 5]), raw.schema, max_files_per_trigger=1)
    S.stream_fct_export_unifie(first, cells, state, ck)
    everything = S.student_stream(spark, f"{root}/all/*", raw.schema, max_files_per_trigger=2)
    got = S.stream_fct_export_unifie(everything, cells, state, ck)
    want = M.fct_export_unifie(M.stg_etudiants(raw), cells)
    assert rows(got) == rows(want)


def _census_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_streamed_quarantine_equals_batch_after_restart(spark, split_source, tmp_path):
    from cohortscope.plans import quality as Q
    raw, root = split_source
    out, ck = str(tmp_path / "q"), str(tmp_path / "ck")
    S.stream_rejected_student_rows(S.student_stream(spark, files(root, [1, 2]), raw.schema), out, ck)
    got = S.stream_rejected_student_rows(
        S.student_stream(spark, f"{root}/all/*", raw.schema, max_files_per_trigger=3), out, ck)
    assert rows(got) == rows(Q.rejected_student_rows(raw))
