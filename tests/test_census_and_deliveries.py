"""Census repair, delivery review, exported marts and the significance test against plain Python."""

import math
import os
import random
from collections import Counter

import pytest

from cohortscope import catalog as C
from cohortscope.functions import chi_square_tail
from cohortscope.plans.census import PREFIXES, SUFFIXES, repair_census
from cohortscope.plans.exports import load_exported_marts
from cohortscope.plans.loads import EXPORTS_PREFIX, parse_student_exports
from cohortscope.plans.models import STUDENT_COLUMNS, kept_student_rows
from cohortscope.sources.csv_io import write_csv

FIGURES = [f"{p}_{s}" for p in PREFIXES for s in SUFFIXES]


def repaired(row):
    """Applies both sums to a dict of figures until nothing is filled."""
    row, before = dict(row), None
    while before != row:
        before = dict(row)
        for groups in ([("ensemble_" + s, ["hommes_" + s, "femmes_" + s]) for s in SUFFIXES],
                       [(p + "_total", [f"{p}_{s}" for s in SUFFIXES[:-1]]) for p in PREFIXES]):
            seen = dict(row)
            for total, parts in groups:
                missing = [c for c in (total, *parts) if seen[c] is None]
                if len(missing) == 1:
                    known = sum(seen[c] for c in parts if seen[c] is not None)
                    value = known if missing[0] == total else seen[total] - known
                    row[missing[0]] = value if value >= 0 else None
    return row


def test_census_repair(spark):
    rng = random.Random(1)
    rows = []
    for i in range(120):  # made-up figures with gaps, some of them inconsistent
        men, women = ([rng.randint(0, 9) for _ in SUFFIXES[:-1]] for _ in "mw")
        parts = [[a + b for a, b in zip(men, women)], men, women]
        values = [v for part in parts for v in (*part, sum(part))]
        for _ in range(i % 12):
            values[rng.randrange(18)] = None if i % 5 else rng.choice([None, 0])
        rows.append((2022, f"{i:02d}", *values))
    rows += [rows[7], rows[7]]
    table = spark.createDataFrame(rows, "year int, department_code string, " + ", ".join(f"{c} bigint" for c in FIGURES))
    expected = {(*r[:2], *repaired(dict(zip(FIGURES, r[2:]))).values()) for r in rows}
    once = repair_census(table)
    assert Counter(map(tuple, once.collect())) == Counter(expected)
    assert Counter(map(tuple, repair_census(once).collect())) == Counter(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_review(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = C.landing(spark, base)
    accepted, _ = parse_student_exports(lines)
    staged = {tuple(r) for r in C.staged_students(spark, base).collect()}
    kept = [(r.file_name, tuple(r[c] for c in STUDENT_COLUMNS)) for r in kept_student_rows(accepted).collect()]
    read = Counter(r.file_name for r in accepted.collect())
    expected = []
    for name, total in Counter(r.file_name for r in lines.where(lines.line_no > 1).collect()).items():
        if name.startswith(EXPORTS_PREFIX):
            own = [v for n, v in kept if n == name]
            new = [v for v in own if v not in staged]
            regions = {v[4] for v in own} - {v[4] for v in staged}
            expected.append((name, total, total - read[name], read[name] - len(own), len(own) - len(new), len(new),
                             len(set(new)), sorted(regions, key=str.encode)))
    assert sorted(map(tuple, C.review_export_delivery(spark, base).collect())) == sorted(expected)


def test_exported_marts_come_back(spark, tmp_path):
    odd = ' "a", b\nc é '  # made-up text with everything CSV has to quote
    profile = spark.createDataFrame([(2022, odd, "20-24 ans", "F", "Data", 3), (2023, "", None, "M", "Data", 1)],
                                    "year_path_started int, region string, age_group string, gender string, path_category_name string, nb_etudiants bigint")
    census = spark.createDataFrame([(2022, "Réunion", "20-39 ans", "F", "F", 7, 1)],
                                   "year int, region string, age_group string, gender string, gender_label string, population_insee bigint, nb_departments bigint")
    write_csv(profile, f"{tmp_path}/fct_profil_sociodem.csv")
    assert load_exported_marts(spark, str(tmp_path)).count() == 0
    assert {tuple(r) for r in spark.table("missing_exports").collect()} == {("fct_insee_par_region_age.csv", True), ("fct_summary_analysis.csv", False)}
    write_csv(census, f"{tmp_path}/fct_insee_par_region_age.csv", encoding="ISO-8859-1")
    assert {tuple(r) for r in load_exported_marts(spark, str(tmp_path)).collect()} == {
        ("fct_profil_sociodem.csv", "UTF-8", 2022, odd, "20-24 ans", "F", "Data", 3, None),
        ("fct_profil_sociodem.csv", "UTF-8", 2023, "", None, "M", "Data", 1, None),
        ("fct_insee_par_region_age.csv", "ISO-8859-1", 2022, "Réunion", "20-39 ans", "F", None, None, 7)}
    assert load_exported_marts(spark, f"{tmp_path}/none").count() == 0


def tail(x, dof):
    """Closed form of the chi-square tail, two degrees at a time."""
    half = x / 2
    total = math.exp(-half) if dof % 2 == 0 else math.erfc(math.sqrt(half))
    for d in range(2 if dof % 2 == 0 else 1, dof, 2):
        total += half ** (d / 2) * math.exp(-half) / math.gamma(d / 2 + 1)
    return total


def test_chi_square_tail(spark):
    rows = [(x, dof) for dof in (1, 2, 3, 4, 5, 11, 30) for x in (0.0, 1e-6, 0.5, 3.84, 11.07, 40.0, 300.0, 2000.0)]
    got = spark.createDataFrame(rows, "x double, dof int").select("x", "dof", chi_square_tail("x", "dof").alias("p"))
    for r in got.collect():
        assert r.p == pytest.approx(tail(r.x, r.dof), abs=1e-12)


def test_representation_significance(spark, sf001):
    index = {}
    for r in C.representation_index(spark, sf001).collect():
        if r.population_insee:
            index.setdefault((r.year, r.region), {})[r.age_band, r.gender] = (r.nb_etudiants or 0, r.population_insee)
    expected = {}
    for place, cells in index.items():
        learners, people = (sum(v[i] for v in cells.values()) for i in (0, 1))
        if learners and len(cells) > 1:
            mean = {c: learners * p / people for c, (_, p) in cells.items()}
            chi2 = sum((n - mean[c]) ** 2 / mean[c] for c, (n, _) in cells.items())
            for c, (n, p) in cells.items():
                residual = (n - mean[c]) / math.sqrt(mean[c] * (1 - p / people))
                expected[*place, *c] = (n, mean[c], residual, chi2, len(cells) - 1, tail(chi2, len(cells) - 1))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in C.representation_significance(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-9, abs=1e-6) for k, v in expected.items())
