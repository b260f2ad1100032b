"""Reference SQL (DuckDB dialect) for the report tables, checks and audits."""

from __future__ import annotations

from .models_sql import (CENSUS_CELLS_SQL, FCT_EXPORT_UNIFIE_SQL, FCT_INSEE_PAR_REGION_AGE_SQL,
                         FCT_PROFIL_SOCIODEM_SQL, FCT_SUMMARY_ANALYSIS_SQL,
                         INT_ETUDIANTS_INSEE_JOINED_SQL, STG_ETUDIANTS_SQL,
                         STG_INSEE_POPULATION_SQL, STUDENT_HARMONISED_SQL, STUDENTS_WITH_BAND_SQL,
                         exact_round)

ETU = f"({FCT_PROFIL_SOCIODEM_SQL})"
INSEE = f"({FCT_INSEE_PAR_REGION_AGE_SQL})"
INSEE_RENAMED = (f"(SELECT * REPLACE (CASE WHEN region = 'Centre-Val de Loire' "
                 f"THEN 'Centre-Val-de-Loire' ELSE region END AS region) FROM {INSEE})")
SUMMARY = f"({FCT_SUMMARY_ANALYSIS_SQL})"
STG = f"({STG_ETUDIANTS_SQL})"
CELLS = f"({CENSUS_CELLS_SQL})"

COMPARAISON_GENRE_SQL = f"""
WITH s AS (
  SELECT year_path_started AS year, region, gender, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants
  FROM {ETU} WHERE gender IN ('F','M') GROUP BY ALL),
s2 AS (SELECT *, CAST(sum(nb_etudiants) OVER (PARTITION BY year, region) AS BIGINT)
          AS total_etu_region_annee FROM s),
c AS (
  SELECT year, region, gender, sum(population_insee) AS p
  FROM {INSEE_RENAMED} WHERE gender IN ('F','M') GROUP BY ALL),
c2 AS (SELECT year, region, gender,
          CASE WHEN sum(p) OVER (PARTITION BY year, region) > 0
               THEN p / sum(p) OVER (PARTITION BY year, region) END AS part_insee FROM c),
j AS (
  SELECT coalesce(s2.year, c2.year) AS year, coalesce(s2.region, c2.region) AS region,
    coalesce(s2.gender, c2.gender) AS gender, s2.nb_etudiants, s2.total_etu_region_annee,
    CASE WHEN s2.total_etu_region_annee > 0 THEN s2.nb_etudiants / s2.total_etu_region_annee END
      AS part_etudiants,
    c2.part_insee,
    CASE WHEN s2.year IS NOT NULL AND c2.year IS NOT NULL THEN 'both'
         WHEN s2.year IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge
  FROM s2 FULL OUTER JOIN c2 ON s2.year = c2.year AND s2.region = c2.region AND s2.gender = c2.gender)
SELECT *, 100 * (part_etudiants - part_insee) AS ecart_points FROM j
"""
# Column order of the comparison: ecart_points after _merge.
COMPARAISON_GENRE_SQL = f"""
SELECT year, region, gender, nb_etudiants, total_etu_region_annee, part_etudiants, part_insee,
  _merge, ecart_points FROM ({COMPARAISON_GENRE_SQL})
"""
CMP = f"({COMPARAISON_GENRE_SQL})"

COMPARISON_MERGE_COUNTS_SQL = f"SELECT _merge, count(*) AS nb_lignes FROM {CMP} GROUP BY ALL"

TREND_ETU_YEAR_TOTAL_SQL = f"""
SELECT year_path_started, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU} GROUP BY ALL
"""
TREND_ETU_YEAR_GENDER_SQL = f"""
SELECT year_path_started, gender, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants
FROM {ETU} GROUP BY ALL
"""
TREND_ETU_YEAR_REGION_SQL = f"""
SELECT year_path_started, region, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants
FROM {ETU} GROUP BY ALL
"""
TREND_GENDER_YEAR_PCT_SQL = f"""
SELECT *, CASE WHEN sum(nb_etudiants) OVER (PARTITION BY year_path_started) > 0
  THEN nb_etudiants / sum(nb_etudiants) OVER (PARTITION BY year_path_started) END AS part_genre
FROM (SELECT year_path_started, gender, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants
      FROM {ETU} WHERE gender IN ('F','M') GROUP BY ALL)
"""
TREND_ETU_AGE_YEAR_SQL = f"""
SELECT *, CASE WHEN sum(nb_etudiants) OVER (PARTITION BY year_path_started) > 0
  THEN nb_etudiants / sum(nb_etudiants) OVER (PARTITION BY year_path_started) END AS part_age
FROM (SELECT year_path_started, age_group, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants
      FROM {ETU} GROUP BY ALL)
"""
TREND_INSEE_YEAR_GENDER_SQL = f"""
SELECT year, gender, CAST(sum(population_insee) AS BIGINT) AS population_insee
FROM {INSEE} WHERE gender IN ('F','M') GROUP BY ALL
"""
TREND_SUMMARY_YEAR_SQL = f"""
SELECT year, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants,
  CAST(sum(population_insee) AS BIGINT) AS population_insee,
  round(avg(ecart_points), 6) + 0.0 AS ecart_points_moyen
FROM {SUMMARY} GROUP BY ALL
"""
REPARTITION_GENRE_OC_SQL = f"""
SELECT gender, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU}
WHERE gender IN ('F','M') GROUP BY ALL
"""
REPARTITION_GENRE_OC_ALL_SQL = f"""
SELECT gender, nb_etudiants, 100.0 * nb_etudiants / sum(nb_etudiants) OVER () AS pct FROM (
  SELECT CASE WHEN gender IN ('F','M') THEN gender ELSE 'Non renseigne' END AS gender,
    CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU} GROUP BY ALL)
"""
REPARTITION_AGE_OC_SQL = f"""
SELECT age_group, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU} GROUP BY ALL
"""
REPARTITION_REGION_OC_SQL = f"""
SELECT region, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU} GROUP BY ALL
"""
GENDER_OC_GLOBAL_SQL = f"""
SELECT gender, nb_etudiants, nb_etudiants / sum(nb_etudiants) OVER () AS part_oc FROM (
  SELECT gender, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU}
  WHERE gender IN ('F','M') GROUP BY ALL)
"""
WOMEN_OC_VS_INSEE_SQL = f"""
WITH s AS (
  SELECT year_path_started AS year,
    CAST(sum(CASE WHEN gender = 'F' THEN nb_etudiants END) AS BIGINT) AS value_oc,
    CAST(sum(nb_etudiants) AS BIGINT) AS total_oc
  FROM {ETU} WHERE gender IN ('F','M') GROUP BY ALL),
c AS (
  SELECT year, CAST(sum(CASE WHEN gender = 'F' THEN population_insee END) AS BIGINT) AS value_insee,
    CAST(sum(population_insee) AS BIGINT) AS total_insee
  FROM {INSEE} WHERE gender IN ('F','M') GROUP BY ALL)
SELECT s.year, 'F' AS gender, value_oc, total_oc, value_insee, total_insee,
  CASE WHEN total_oc > 0 THEN value_oc / total_oc END AS part_f_oc,
  CASE WHEN total_insee > 0 THEN value_insee / total_insee END AS part_f_insee
FROM s LEFT JOIN c ON s.year = c.year WHERE value_oc IS NOT NULL
"""
GENDER_POP_ACTIVE_CMP_SQL = f"""
WITH s AS ({GENDER_OC_GLOBAL_SQL}),
c AS (SELECT gender, p / sum(p) OVER () AS part_insee FROM (
  SELECT gender, sum(population_insee) AS p FROM {INSEE} WHERE gender IN ('F','M') GROUP BY ALL))
SELECT coalesce(s.gender, c.gender) AS gender, s.nb_etudiants, s.part_oc, c.part_insee,
  100 * (s.part_oc - c.part_insee) AS ecart_pts
FROM s FULL OUTER JOIN c ON s.gender = c.gender
"""
REGION_REPR_SQL = f"""
WITH s AS (SELECT region, nb_etudiants, nb_etudiants / sum(nb_etudiants) OVER () AS part_oc FROM (
  SELECT region, CAST(sum(nb_etudiants) AS BIGINT) AS nb_etudiants FROM {ETU} GROUP BY ALL)),
c AS (SELECT region, population_insee, population_insee / sum(population_insee) OVER () AS part_insee
  FROM (SELECT region, CAST(sum(population_insee) AS BIGINT) AS population_insee
        FROM {INSEE_RENAMED} GROUP BY ALL)),
j AS (SELECT coalesce(s.region, c.region) AS region, s.nb_etudiants, s.part_oc, c.part_insee,
  c.population_insee, 100 * (s.part_oc - c.part_insee) AS ecart_points
  FROM s FULL OUTER JOIN c ON s.region = c.region)
SELECT *, CASE WHEN ecart_points > 0 THEN 'Sur-representee'
               WHEN ecart_points < 0 THEN 'Sous-representee' ELSE 'Neutre' END AS surrepresentation
FROM j
"""
GAP_F_YEAR_SQL = f"""
SELECT year, avg(ecart_points) AS ecart_points FROM {CMP}
WHERE gender = 'F' AND ecart_points IS NOT NULL GROUP BY ALL
"""
GAP_ABS_YEAR_SQL = f"""
SELECT year, avg(abs(ecart_points)) AS ecart_abs FROM {CMP}
WHERE ecart_points IS NOT NULL GROUP BY ALL
"""
HEAT_REGION_GENDER_SQL = f"""
SELECT region, gender, avg(ecart_points) AS ecart_points FROM {CMP}
WHERE ecart_points IS NOT NULL GROUP BY ALL
"""
PENETRATION_RATE_SQL = f"""
WITH s AS (SELECT year_path_started AS year, region, count(DISTINCT user_id) AS nb_etudiants
           FROM {STG} GROUP BY ALL),
p AS (SELECT year, region, CAST(sum(population_insee) AS BIGINT) AS population_insee
      FROM {CELLS} WHERE gender IN ('F','M') GROUP BY ALL)
SELECT s.year, s.region, s.nb_etudiants, p.population_insee,
  {exact_round('100 * s.nb_etudiants', 'p.population_insee', 2)} AS penetration_pct
FROM s LEFT JOIN p ON s.year = p.year AND s.region = p.region
"""
AGE_REPRESENTATION_SQL = f"""
WITH s AS (SELECT year, age_band, nb_etudiants,
             nb_etudiants / sum(nb_etudiants) OVER (PARTITION BY year) AS share_oc FROM (
  SELECT year_path_started AS year, age_group_insee AS age_band, count(DISTINCT user_id) AS nb_etudiants
  FROM ({STUDENTS_WITH_BAND_SQL}) GROUP BY ALL)),
c AS (SELECT year, age_band, population_insee,
        population_insee / sum(population_insee) OVER (PARTITION BY year) AS share_insee FROM (
  SELECT year, age_group_insee AS age_band, CAST(sum(population_insee) AS BIGINT) AS population_insee
  FROM {CELLS} WHERE gender IN ('F','M') AND age_group_insee IN ('20-39 ans','40-59 ans','60+ ans')
  GROUP BY ALL)),
j AS (SELECT coalesce(s.year, c.year) AS year, coalesce(s.age_band, c.age_band) AS age_band,
  s.nb_etudiants, s.share_oc, c.population_insee, c.share_insee,
  100 * (s.share_oc - c.share_insee) AS gap_points
  FROM s FULL OUTER JOIN c ON s.year = c.year AND s.age_band = c.age_band)
SELECT *, CASE WHEN gap_points > 0 THEN 'Sur-representee' WHEN gap_points < 0 THEN 'Sous-representee'
               ELSE 'Neutre' END AS label FROM j
"""
REPRESENTATION_INDEX_SQL = f"""
WITH s AS (SELECT year_path_started AS year, region, age_group_insee AS age_band, gender,
             count(DISTINCT user_id) AS nb_etudiants
           FROM ({STUDENTS_WITH_BAND_SQL}) WHERE gender IN ('F','M') GROUP BY ALL),
c AS (SELECT year, region, age_group_insee AS age_band, gender, population_insee FROM {CELLS}
      WHERE gender IN ('F','M') AND age_group_insee IN ('20-39 ans','40-59 ans','60+ ans')),
j AS (SELECT coalesce(s.year, c.year) AS year, coalesce(s.region, c.region) AS region,
        coalesce(s.age_band, c.age_band) AS age_band, coalesce(s.gender, c.gender) AS gender,
        s.nb_etudiants, c.population_insee
      FROM s FULL OUTER JOIN c ON s.year = c.year AND s.region = c.region
        AND s.age_band = c.age_band AND s.gender = c.gender),
k AS (SELECT *,
  CASE WHEN sum(nb_etudiants) OVER (PARTITION BY year, region) > 0
       THEN nb_etudiants / sum(nb_etudiants) OVER (PARTITION BY year, region) END AS share_oc,
  CASE WHEN sum(population_insee) OVER (PARTITION BY year, region) > 0
       THEN population_insee / sum(population_insee) OVER (PARTITION BY year, region) END AS share_insee
  FROM j)
SELECT *, 100 * (share_oc - share_insee) AS gap_points,
  CASE WHEN share_insee <> 0 THEN share_oc / share_insee END AS "index" FROM k
"""
WOMEN_SHARE_BY_REGION_YEAR_SQL = f"""
SELECT year_path_started AS year, region, count(*) AS n_rows,
  count(*) FILTER (WHERE gender = 'F') AS n_femmes,
  {exact_round("100 * count(*) FILTER (WHERE gender = 'F')", 'count(*)', 2)} AS pct_femmes
FROM {STG} GROUP BY ALL
"""
REGION_GROWTH_YEAR_OVER_YEAR_SQL = f"""
WITH c AS (SELECT region, year_path_started AS year, count(DISTINCT user_id) AS nb_etudiants
           FROM {STG} GROUP BY ALL)
SELECT c.region, c.year, c.nb_etudiants, p.nb_etudiants AS prev_nb_etudiants,
  {exact_round('100 * (c.nb_etudiants - p.nb_etudiants)', 'p.nb_etudiants', 2)} AS growth_pct
FROM c LEFT JOIN c p ON p.region = c.region AND p.year = c.year - 1
"""
REPEATED_USER_IDS_SQL = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT year_path_started) AS n_years,
  count(DISTINCT region) AS n_regions, count(DISTINCT age_group) AS n_age_groups,
  count(DISTINCT gender) AS n_genders
FROM {STG} GROUP BY ALL HAVING count(*) > 1
"""
COVERAGE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM {ETU}) AS n_rows,
  (SELECT count(DISTINCT user_id) FROM {STG}) AS n_users,
  (SELECT CAST(coalesce(sum(nb_etudiants), 0) AS BIGINT) FROM {ETU}) AS nb_etudiants_sum,
  (SELECT count(DISTINCT region) FROM {ETU}) AS n_regions,
  (SELECT coalesce(list_sort(list(DISTINCT year_path_started)), []) FROM {ETU}) AS years
"""
JOIN_STATUS_COVERAGE_SQL = f"""
SELECT 'all' AS scope, join_scope, count(*) AS n_rows FROM {SUMMARY} GROUP BY ALL
UNION ALL
SELECT 'match', join_scope, count(*) FROM {SUMMARY} WHERE contains(lower(region), 'corse') GROUP BY ALL
"""
REGION_LABEL_PRESENCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name,
  CASE WHEN count(*) = 0 THEN 'empty'
       WHEN count(*) FILTER (WHERE contains(lower(region), 'corse')) > 0 THEN 'found'
       ELSE 'none' END AS status,
  coalesce(list_sort(list(DISTINCT region) FILTER (WHERE contains(lower(region), 'corse'))), [])
    AS labels
FROM {src}""" for name, src in (("fct_profil_sociodem", ETU), ("fct_insee_par_region_age", INSEE),
                                ("fct_summary_analysis", SUMMARY)))

EXPORT = f"({FCT_EXPORT_UNIFIE_SQL})"
PREVIEW_FLAGSHIP_SQL = f"""
SELECT * FROM {EXPORT} ORDER BY year DESC, region COLLATE "C", age_group COLLATE "C",
  gender COLLATE "C" LIMIT 10
"""
SLICE_REPORT_SQL = f"SELECT * FROM {EXPORT} WHERE year BETWEEN 2023 AND 2024 AND gender IN ('F')"
EXPORT_UNIFIED_CSV_SQL = f"SELECT * FROM {EXPORT}"

MART_DUPLICATE_COUNTS_SQL = f"""
SELECT 'fct_profil_sociodem' AS mart, 'year_path_started,region,age_group,gender' AS grain,
  count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT year_path_started, region, age_group, gender
                                    FROM {ETU})) AS duplicate_rows FROM {ETU}
UNION ALL
SELECT 'fct_insee_par_region_age', 'year,region,age_group,gender', count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT year, region, age_group, gender FROM {INSEE}))
FROM {INSEE}
UNION ALL
SELECT 'fct_summary_analysis', 'year,region,gender', count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT year, region, gender FROM {SUMMARY}))
FROM {SUMMARY}
"""

QUALITY_REPORT_STUDENTS_SQL = """
WITH n AS (SELECT count(*) AS n_rows,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM etudiants)) AS duplicate_rows
           FROM etudiants),
nulls AS (
  SELECT * FROM (SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS user_id,
    count(*) FILTER (WHERE path_category_name IS NULL) AS path_category_name,
    count(*) FILTER (WHERE age_group IS NULL) AS age_group,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE region IS NULL) AS region,
    count(*) FILTER (WHERE year_path_started IS NULL) AS year_path_started,
    count(*) FILTER (WHERE source_file IS NULL) AS source_file,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM etudiants) UNPIVOT (null_count FOR column_name IN (user_id, path_category_name, age_group,
    gender, region, year_path_started, source_file, loaded_at))),
meta AS (SELECT * FROM (VALUES ('user_id', 1, 'string'), ('path_category_name', 2, 'string'),
   ('age_group', 3, 'string'), ('gender', 4, 'string'), ('region', 5, 'string'),
   ('year_path_started', 6, 'string'), ('source_file', 7, 'string'), ('loaded_at', 8, 'timestamp_ntz'))
   t(column_name, ordinal, data_type))
SELECT m.column_name, m.ordinal, m.data_type, nulls.null_count,
  """ + exact_round("100 * nulls.null_count", "n.n_rows", 2) + """ AS null_pct,
  n.n_rows, n.duplicate_rows
FROM meta m JOIN nulls USING (column_name) CROSS JOIN n
"""

REJECTED_STUDENT_ROWS_SQL = f"""
SELECT user_id, path_category_name, age_group, gender, region, year_path_started, source_file,
  loaded_at, reject_reason AS reason
FROM ({STUDENT_HARMONISED_SQL}) WHERE reject_reason IS NOT NULL
"""

RAW_LABEL_MAPPING_SQL = f"""
WITH h AS ({STUDENT_HARMONISED_SQL})
SELECT 'age_group' AS dimension, age_group AS raw_value, any_value(h_age_group) AS canonical,
  count(*) AS n_rows FROM h GROUP BY age_group
UNION ALL
SELECT 'gender', gender, any_value(h_gender), count(*) FROM h GROUP BY gender
UNION ALL
SELECT 'region', region, any_value(h_region), count(*) FROM h GROUP BY region
"""

LATE_ARRIVALS_BY_YEAR_SQL = f"""
SELECT h_year_path_started AS year_path_started, count(*) AS n_rows,
  count(*) FILTER (WHERE year(loaded_at) > h_year_path_started) AS n_late,
  max(loaded_at) AS last_loaded_at
FROM ({STUDENT_HARMONISED_SQL}) WHERE reject_reason IS NULL GROUP BY ALL
"""

CENSUS_LOAD_AUDIT_SQL = """
SELECT is_drom, count(*) AS nb_rows FROM insee_population_enrichi GROUP BY ALL
"""

GEO_DUPLICATE_CODES_SQL = """
SELECT department_code, count(*) AS row_count FROM geo_ref_department_region
GROUP BY ALL HAVING count(*) > 1
"""

ENRICH_CENSUS_GEOGRAPHY_SQL = """
WITH g AS (
  SELECT trim(department_code, ' ') AS code, any_value(region_code) AS g_region_code,
    any_value(region_name) AS g_region_name, any_value(is_drom) AS g_is_drom,
    any_value(drom_group) AS g_drom_group
  FROM geo_ref_department_region WHERE department_code IS NOT NULL
  GROUP BY 1 HAVING count(*) = 1)
SELECT c.* REPLACE (
  CASE WHEN g.code IS NOT NULL THEN g.g_region_code ELSE c.region_code END AS region_code,
  CASE WHEN g.code IS NOT NULL THEN g.g_region_name ELSE c.region_name END AS region_name,
  CASE WHEN g.code IS NOT NULL THEN g.g_is_drom ELSE c.is_drom END AS is_drom,
  CASE WHEN g.code IS NOT NULL THEN g.g_drom_group ELSE c.drom_group END AS drom_group)
FROM insee_population_enrichi c LEFT JOIN g ON trim(c.department_code, ' ') = g.code
"""

APPROX_PROFILE_COUNTS_GROUPS_SQL = f"""
SELECT year_path_started, region, age_group, gender, path_category_name,
  CAST(count(DISTINCT user_id) AS DOUBLE) AS nb_etudiants_exact
FROM {STG} GROUP BY ALL
"""

STREAM_MONTHLY_LOAD_VOLUME_SQL = f"""
SELECT date_trunc('month', loaded_at) AS month_start, count(*) AS n_rows,
  count(*) FILTER (WHERE reject_reason IS NULL) AS n_kept
FROM ({STUDENT_HARMONISED_SQL}) GROUP BY ALL
"""

CENSUS_TOTAL_CONSISTENCY_SQL = "\nUNION ALL\n".join(
    [f"""SELECT year, department_code, department_name, 'band_sum' AS "check", '{p}_total' AS measure,
  {p}_total AS reported, {p}_0_19 + {p}_20_39 + {p}_40_59 + {p}_60_74 + {p}_75_plus AS computed,
  {p}_total - ({p}_0_19 + {p}_20_39 + {p}_40_59 + {p}_60_74 + {p}_75_plus) AS difference
FROM insee_population_enrichi
WHERE {p}_total <> {p}_0_19 + {p}_20_39 + {p}_40_59 + {p}_60_74 + {p}_75_plus"""
     for p in ("ensemble", "hommes", "femmes")]
    + [f"""SELECT year, department_code, department_name, 'gender_sum', 'ensemble_{s}',
  ensemble_{s}, hommes_{s} + femmes_{s}, ensemble_{s} - (hommes_{s} + femmes_{s})
FROM insee_population_enrichi WHERE ensemble_{s} <> hommes_{s} + femmes_{s}"""
       for s in ("0_19", "20_39", "40_59", "60_74", "75_plus", "total")])


BUILD_ALL_MODELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, count(*) AS row_count FROM ({sql})" for name, sql in (
        ("stg_etudiants", STG_ETUDIANTS_SQL), ("stg_insee_population", STG_INSEE_POPULATION_SQL),
        ("int_etudiants_insee_joined", INT_ETUDIANTS_INSEE_JOINED_SQL),
        ("fct_profil_sociodem", FCT_PROFIL_SOCIODEM_SQL),
        ("fct_insee_par_region_age", FCT_INSEE_PAR_REGION_AGE_SQL),
        ("fct_summary_analysis", FCT_SUMMARY_ANALYSIS_SQL),
        ("fct_export_unifie", FCT_EXPORT_UNIFIE_SQL)))


def _literal(v) -> str:
    return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"


def _test_sql(model: str, model_sql: str, test: str, column: str, values=(), grain=()) -> str:
    src = f"({model_sql})"
    if test == "not_null":
        failures = f"(SELECT count(*) FROM {src} WHERE {column} IS NULL)"
    elif test == "accepted_values":
        listed = ", ".join(_literal(v) for v in values)
        failures = (f"(SELECT count(DISTINCT {column}) FROM {src} "
                    f"WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))")
    elif test == "unique":
        keys = ", ".join(grain)
        failures = f"(SELECT count(*) FROM (SELECT {keys} FROM {src} GROUP BY ALL HAVING count(*) > 1))"
    else:
        failures = (f"(SELECT count(*) FROM {src} WHERE gender IS NULL OR gender NOT IN ('F', 'M') "
                    "OR year IS NULL OR region IS NULL OR age_group IS NULL OR nb_etudiants IS NULL)")
    return (f"SELECT '{model}' AS model, '{test}' AS test, '{column}' AS column_name, "
            f"{failures} AS failures, CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END AS status")


_STUDENT_COLS = ("user_id", "path_category_name", "age_group", "gender", "region", "year_path_started")
_AGES = ("20-24 ans", "25-29 ans", "30-34 ans", "35-39 ans", "40-44 ans", "45-49 ans", "50-54 ans",
         "55-59 ans", "60 ans ou plus")
_STATUSES = ("matched", "etudiants_only", "insee_only")

TEST_STAGING_MODELS_SQL = "\nUNION ALL\n".join(
    [_test_sql("stg_etudiants", STG_ETUDIANTS_SQL, "not_null", c) for c in _STUDENT_COLS]
    + [_test_sql("stg_etudiants", STG_ETUDIANTS_SQL, "accepted_values", c, v) for c, v in (
        ("path_category_name", ("Data",)), ("age_group", _AGES),
        ("gender", ("F", "M", "Non renseigné")), ("year_path_started", (2022, 2023, 2024, 2025)))]
    + [_test_sql("stg_etudiants", STG_ETUDIANTS_SQL, "unique", "grain", grain=_STUDENT_COLS)]
    + [_test_sql("stg_insee_population", STG_INSEE_POPULATION_SQL, "not_null", c) for c in (
        "year", "region_name_standardized", "age_group_insee", "gender_insee", "population")]
    + [_test_sql("stg_insee_population", STG_INSEE_POPULATION_SQL, "accepted_values", c, v)
       for c, v in (("year", (2022, 2023, 2024, 2025)),
                    ("age_group_insee", ("0-19 ans", "20-39 ans", "40-59 ans", "60+ ans")),
                    ("gender_insee", ("M", "F", "ALL")))])

TEST_MART_MODELS_SQL = "\nUNION ALL\n".join(
    [_test_sql("int_etudiants_insee_joined", INT_ETUDIANTS_INSEE_JOINED_SQL, "not_null", "match_status"),
     _test_sql("int_etudiants_insee_joined", INT_ETUDIANTS_INSEE_JOINED_SQL, "accepted_values",
               "match_status", _STATUSES)]
    + [_test_sql("fct_profil_sociodem", FCT_PROFIL_SOCIODEM_SQL, "not_null", c) for c in (
        "year_path_started", "region", "age_group", "gender", "nb_etudiants")]
    + [_test_sql("fct_insee_par_region_age", FCT_INSEE_PAR_REGION_AGE_SQL, "not_null", c) for c in (
        "year", "region", "age_group", "gender", "population_insee")]
    + [_test_sql("fct_summary_analysis", FCT_SUMMARY_ANALYSIS_SQL, "not_null", c) for c in (
        "year", "region", "gender", "join_scope", "nb_etudiants", "population_insee")]
    + [_test_sql("fct_summary_analysis", FCT_SUMMARY_ANALYSIS_SQL, "accepted_values", "gender", ("F", "M")),
       _test_sql("fct_summary_analysis", FCT_SUMMARY_ANALYSIS_SQL, "accepted_values", "join_scope",
                 _STATUSES)]
    + [_test_sql("fct_export_unifie", FCT_EXPORT_UNIFIE_SQL, "not_null", c) for c in (
        "year", "region", "age_group", "gender", "nb_etudiants")]
    + [_test_sql("fct_export_unifie", FCT_EXPORT_UNIFIE_SQL, "accepted_values", "gender", ("F", "M")),
       _test_sql("fct_export_unifie", FCT_EXPORT_UNIFIE_SQL, "row_validity", "row")])

BUILD_AND_TEST_SQL = f"{TEST_STAGING_MODELS_SQL}\nUNION ALL\n{TEST_MART_MODELS_SQL}"

AGE_PIVOT_SQL = "SELECT year, " + ", ".join(
    f"CAST(sum(nb_etudiants) FILTER (WHERE age_group = '{a}') AS BIGINT) AS \"{a}\""
    for a in ("20-24 ans", "25-29 ans", "30-34 ans", "35-39 ans", "40-44 ans", "45-49 ans",
              "50-54 ans", "55-59 ans", "60 ans ou plus")) + f" FROM {EXPORT} GROUP BY year"

KPI_LABELS_SQL = f"""
SELECT gender,
  CASE WHEN nb_etudiants IS NOT NULL THEN format('{{:,}}', nb_etudiants) END AS nb_label,
  CASE WHEN part_oc IS NOT NULL
       THEN printf('%.1f', CAST(round(CAST(part_oc AS DECIMAL(38,18)) * 100, 1) AS DOUBLE)) || '%' END
    AS part_oc_label,
  CASE WHEN part_insee IS NOT NULL
       THEN printf('%.1f', CAST(round(CAST(part_insee AS DECIMAL(38,18)) * 100, 1) AS DOUBLE)) || '%' END
    AS part_insee_label,
  CASE WHEN ecart_pts IS NOT NULL THEN
    (CASE WHEN round(CAST(ecart_pts AS DECIMAL(38,18)), 2) >= 0 THEN '+' ELSE '' END)
    || printf('%.2f', CAST(round(CAST(ecart_pts AS DECIMAL(38,18)), 2) AS DOUBLE)) || ' pts' END
    AS ecart_label
FROM ({GENDER_POP_ACTIVE_CMP_SQL})
"""

CHECK_NOT_NULL_SQL = """
SELECT * FROM etudiants WHERE user_id IS NULL OR path_category_name IS NULL OR age_group IS NULL
  OR gender IS NULL OR region IS NULL OR year_path_started IS NULL
"""
CHECK_ACCEPTED_VALUES_SQL = """
SELECT age_group, count(*) AS row_count FROM etudiants
WHERE age_group IS NOT NULL AND age_group NOT IN ('20-24 ans','25-29 ans','30-34 ans','35-39 ans',
  '40-44 ans','45-49 ans','50-54 ans','55-59 ans','60 ans ou plus') GROUP BY ALL
"""
CHECK_UNIQUE_SQL = """
SELECT user_id, path_category_name, age_group, gender, region, year_path_started, count(*) AS row_count
FROM etudiants GROUP BY ALL HAVING count(*) > 1
"""
CHECK_ROWS_SQL = f"""
SELECT * FROM {EXPORT} WHERE gender IS NULL OR gender NOT IN ('F', 'M') OR year IS NULL
  OR region IS NULL OR age_group IS NULL OR nb_etudiants IS NULL
"""

ENROLMENT_FORECAST_SQL = f"""
WITH c AS (SELECT region, year_path_started AS y, count(DISTINCT user_id) AS n FROM {STG} GROUP BY ALL),
p AS (SELECT region,
        coalesce(max(n) FILTER (WHERE y = 2022), 0) AS c22, coalesce(max(n) FILTER (WHERE y = 2023), 0) AS c23,
        coalesce(max(n) FILTER (WHERE y = 2024), 0) AS c24, coalesce(max(n) FILTER (WHERE y = 2025), 0) AS c25
      FROM c GROUP BY region)
SELECT region, CAST(c25 AS BIGINT) AS last_actual,
  CAST(0.6 * c25 + 0.4 * (0.6 * c24 + 0.4 * (0.6 * c23 + 0.4 * c22)) AS DOUBLE) AS forecast_2026
FROM p
"""


def _block(metric_id: str, label: str, source: str, sql: str, value: str, year="NULL",
           region="NULL", gender="NULL", age_group="NULL") -> str:
    return (f"SELECT '{metric_id}' AS metric_id, '{label}' AS metric_label, "
            f"CAST({year} AS INTEGER) AS year, CAST({region} AS VARCHAR) AS region, "
            f"CAST({gender} AS VARCHAR) AS gender, CAST({age_group} AS VARCHAR) AS age_group, "
            f"'{source}' AS source, CAST({value} AS DOUBLE) AS value FROM ({sql})")


FINAL_INDICATORS_SQL = "\nUNION ALL\n".join([
    _block("oc_students_total_year", "Evolution du nombre etudiants OC", "OC",
           TREND_ETU_YEAR_TOTAL_SQL, "nb_etudiants", year="year_path_started"),
    _block("oc_gender_distribution", "Repartition OC par genre", "OC", REPARTITION_GENRE_OC_SQL,
           "nb_etudiants", gender="gender"),
    _block("women_share_year", "Part des femmes OC", "OC", WOMEN_OC_VS_INSEE_SQL, "part_f_oc",
           year="year", gender="'F'"),
    _block("women_share_year", "Part des femmes INSEE", "INSEE", WOMEN_OC_VS_INSEE_SQL,
           "part_f_insee", year="year", gender="'F'"),
    _block("oc_age_distribution", "Repartition OC par tranche age", "OC", REPARTITION_AGE_OC_SQL,
           "nb_etudiants", age_group="age_group"),
    _block("oc_region_distribution", "Repartition OC par region", "OC", REPARTITION_REGION_OC_SQL,
           "nb_etudiants", region="region"),
    _block("gap_region_gender_mean_points", "Ecart moyen OC vs INSEE (points) par region et genre",
           "OC_vs_INSEE", HEAT_REGION_GENDER_SQL, "ecart_points", region="region", gender="gender"),
    _block("gap_women_year_points", "Ecart OC vs INSEE femmes (points) par annee", "OC_vs_INSEE",
           GAP_F_YEAR_SQL, "ecart_points", year="year", gender="'F'"),
    _block("gap_abs_year_points", "Ecart absolu moyen OC vs INSEE (points) par annee", "OC_vs_INSEE",
           GAP_ABS_YEAR_SQL, "ecart_abs", year="year"),
])
