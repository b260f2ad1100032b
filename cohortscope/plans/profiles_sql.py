"""Reference SQL (DuckDB dialect) for learner profiles and for the drift of student exports."""

from .models_sql import BAND_CASE, STG_ETUDIANTS_SQL, STUDENT_HARMONISED_SQL

PROFILE_HISTORY_SQL = f"""
WITH enrolments AS (
  SELECT h_user_id AS user_id, h_region AS region, h_age_group AS age_group, h_gender AS gender,
    min(loaded_at) AS valid_from
  FROM ({STUDENT_HARMONISED_SQL}) WHERE reject_reason IS NULL
  GROUP BY h_user_id, h_region, h_age_group, h_gender, h_year_path_started, h_path_category_name),
states AS (
  SELECT * FROM enrolments
  QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY region DESC, age_group DESC, gender DESC) = 1),
versions AS (
  SELECT * FROM states
  QUALIFY (region, age_group, gender) IS DISTINCT FROM lag((region, age_group, gender)) OVER (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
  region, age_group, gender
FROM versions
"""

WOMEN_SHARE_CHANGE_SQL = f"""
WITH g AS (
  SELECT year_path_started AS year, region, age_group,
    count(DISTINCT user_id) FILTER (gender = 'F') AS f, count(DISTINCT user_id) FILTER (gender = 'M') AS m
  FROM ({STG_ETUDIANTS_SQL}) WHERE gender IN ('F', 'M') GROUP BY ALL),
y AS (SELECT year, sum(f + m) AS n, sum(f) / sum(f + m) AS s FROM g GROUP BY ALL),
both_years AS (
  SELECT now.year, now.s AS s1, was.s AS s0, now.n AS n1, was.n AS n0 FROM y AS now JOIN y AS was ON was.year = now.year - 1),
members AS (
  SELECT DISTINCT b.*, region, age_group FROM both_years AS b JOIN g ON g.year IN (b.year, b.year - 1)),
v AS (
  SELECT k.*, coalesce(a.f + a.m, 0) AS nb_prev, coalesce(c.f + c.m, 0) AS nb,
    coalesce(a.f / (a.f + a.m), c.f / (c.f + c.m)) AS g0, coalesce(c.f / (c.f + c.m), a.f / (a.f + a.m)) AS g1
  FROM members AS k
  LEFT JOIN g AS a ON a.year = k.year - 1 AND a.region = k.region AND a.age_group = k.age_group
  LEFT JOIN g AS c ON c.year = k.year AND c.region = k.region AND c.age_group = k.age_group)
SELECT year, region, age_group, nb_prev, nb,
  round(100 * (nb / n1 - nb_prev / n0) * ((g0 + g1) / 2 - (s0 + s1) / 2), 6) AS mix_points,
  round(100 * (g1 - g0) * (nb_prev / n0 + nb / n1) / 2, 6) AS within_points,
  round(100 * (s1 - s0), 6) AS change_points
FROM v
"""


def _level(number: int, source: str, age: str, region: str) -> str:
    """SQL for one level: its groups, each with the learners and whether they are enough."""
    return (f"l{number} AS (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY year, g_region, g_age, gender) AS n "
            f"FROM (SELECT * EXCLUDE (n, g_age, g_region), {age} AS g_age, {region} AS g_region FROM {source} WHERE n < 5))")


PROTECTED_PROFILES_SQL = f"""
WITH l0 AS (
  SELECT year_path_started AS year, region, age_group, gender, user_id, 0 AS n, '' AS g_age, '' AS g_region
  FROM ({STG_ETUDIANTS_SQL})),
{_level(1, "l0", "age_group", "region")},
{_level(2, "l1", BAND_CASE, "region")},
{_level(3, "l2", "NULL", "region")},
{_level(4, "l3", "NULL", "NULL")}
SELECT DISTINCT level, year, g_region AS region, g_age AS age_group, gender, n AS nb_etudiants FROM (
  SELECT 1 AS level, * FROM l1 UNION ALL BY NAME SELECT 2 AS level, * FROM l2
  UNION ALL BY NAME SELECT 3 AS level, * FROM l3 UNION ALL BY NAME SELECT 4 AS level, * FROM l4)
WHERE n >= 5
"""

EXPORT_DRIFT_SQL = """
WITH exports AS (
  SELECT source_file, count(*) AS n_rows, row_number() OVER (ORDER BY min(loaded_at), source_file) AS place
  FROM etudiants GROUP BY source_file),
cells AS (
  SELECT place, column_name, value FROM (
    SELECT source_file, unnest([
      {'column_name': 'path_category_name', 'value': path_category_name}, {'column_name': 'age_group', 'value': age_group},
      {'column_name': 'gender', 'value': gender}, {'column_name': 'region', 'value': region},
      {'column_name': 'year_path_started', 'value': year_path_started}], recursive := true)
    FROM etudiants) JOIN exports USING (source_file)),
counts AS (SELECT place, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
compared AS (
  SELECT e.place, v.column_name, v.value,
    coalesce(sum(c.n) FILTER (c.place = e.place), 0) AS own, coalesce(sum(c.n) FILTER (c.place < e.place), 0) AS earlier
  FROM exports AS e CROSS JOIN (SELECT DISTINCT column_name, value FROM counts) AS v
  LEFT JOIN counts AS c ON c.column_name = v.column_name AND c.value IS NOT DISTINCT FROM v.value AND c.place <= e.place
  GROUP BY ALL)
SELECT source_file, column_name, n_rows,
  coalesce(list(value ORDER BY value) FILTER (own > 0 AND earlier = 0 AND value IS NOT NULL), []) AS new_values,
  round(sum(abs(own / n_rows - earlier / nullif(before, 0))) / 2, 6) AS shift
FROM compared JOIN (SELECT *, coalesce(sum(n_rows) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM exports)
  USING (place)
GROUP BY source_file, column_name, n_rows
"""
