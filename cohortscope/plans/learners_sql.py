"""Reference SQL (DuckDB dialect) for the figures that follow single learners."""

from .models_sql import (CENSUS_CELLS_SQL, STG_ETUDIANTS_SQL, STUDENT_HARMONISED_SQL, STUDENTS_WITH_BAND_SQL,
                         exact_round)

RESTATED_FIGURES_SQL = f"""
WITH closings AS (
  SELECT unnest(generate_series(min(year(loaded_at)), max(year(loaded_at)))) AS closing_year FROM etudiants),
figures AS (
  SELECT CAST(closing_year AS INTEGER) AS closing_year, h_year_path_started AS year, h_region AS region,
    count(DISTINCT h_user_id) AS nb_etudiants,
    count(DISTINCT h_user_id) FILTER (h_gender = 'F') AS nb_femmes,
    count(DISTINCT h_user_id) FILTER (h_gender = 'M') AS nb_hommes
  FROM closings JOIN ({STUDENT_HARMONISED_SQL}) ON year(loaded_at) <= closing_year
  WHERE reject_reason IS NULL GROUP BY ALL)
SELECT *, {exact_round('100 * nb_femmes', '(nb_femmes + nb_hommes)', 2)} AS pct_femmes FROM figures
"""

RECOVERED_GENDERS_SQL = f"""
WITH shown AS (
  SELECT h_user_id AS user_id, min(h_gender) AS known FROM ({STUDENT_HARMONISED_SQL})
  WHERE h_gender IN ('F', 'M') AND h_user_id <> ''
  GROUP BY ALL HAVING count(DISTINCT h_gender) = 1),
filled AS (
  SELECT user_id, path_category_name, age_group,
    CASE WHEN gender IN ('F', 'M') THEN gender ELSE coalesce(known, gender) END AS gender,
    region, year_path_started,
    CASE WHEN gender IN ('F', 'M') THEN 1 WHEN known IS NOT NULL THEN 2 ELSE 3 END AS origin
  FROM ({STG_ETUDIANTS_SQL}) LEFT JOIN shown USING (user_id))
SELECT user_id, path_category_name, age_group, gender, region, year_path_started,
  CASE min(origin) WHEN 1 THEN 'declared' WHEN 2 THEN 'recovered' ELSE 'unknown' END AS gender_source
FROM filled GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, year_path_started AS year FROM ({STG_ETUDIANTS_SQL})),
firsts AS (SELECT user_id, min(year) AS first_year FROM active GROUP BY ALL),
counted AS (
  SELECT first_year, CAST(y AS INTEGER) AS year, count(*) AS cohort_size,
    count(*) FILTER (EXISTS (SELECT 1 FROM active WHERE active.user_id = firsts.user_id AND active.year = y)) AS nb_active
  FROM firsts, generate_series(2022, 2025) AS years(y) WHERE y >= first_year GROUP BY ALL)
SELECT *, {exact_round('100 * nb_active', 'cohort_size', 2)} AS retention_pct FROM counted
"""

PENETRATION_BY_PROFILE_SQL = f"""
WITH s AS (
  SELECT year_path_started AS year, region, age_group_insee AS age_band, gender, count(DISTINCT user_id) AS nb_etudiants,
    grouping(region, age_group_insee, gender) AS level
  FROM ({STUDENTS_WITH_BAND_SQL}) GROUP BY year_path_started, CUBE (region, age_group_insee, gender)),
c AS (
  SELECT year, region, age_group_insee AS age_band, gender, CAST(sum(population_insee) AS BIGINT) AS population_insee,
    grouping(region, age_group_insee, gender) AS level
  FROM ({CENSUS_CELLS_SQL}) WHERE gender IN ('F', 'M') GROUP BY year, CUBE (region, age_group_insee, gender))
SELECT s.year, s.region, s.age_band, s.gender, nb_etudiants, population_insee,
  {exact_round('100 * nb_etudiants', 'population_insee', 2)} AS penetration_pct
FROM s LEFT JOIN c ON s.level = c.level AND s.year = c.year AND s.region IS NOT DISTINCT FROM c.region
  AND s.age_band IS NOT DISTINCT FROM c.age_band AND s.gender IS NOT DISTINCT FROM c.gender
WHERE s.level % 2 = 1 OR s.gender IN ('F', 'M')
"""
