"""Value domains and alias tables of the cohort-versus-census study.

Every function that harmonises or filters takes its lists from here by
default, so the same operators can be pointed at another cohort by
passing different lists.
"""

from __future__ import annotations

# Years analysed, in both the cohort and the census.
YEARS = (2022, 2023, 2024, 2025)

# Training path category the study keeps.
KEPT_PATHS = ("Data",)

# Five-year age groups of the cohort that the study keeps, in display order.
STUDENT_AGE_GROUPS = (
    "20-24 ans",
    "25-29 ans",
    "30-34 ans",
    "35-39 ans",
    "40-44 ans",
    "45-49 ans",
    "50-54 ans",
    "55-59 ans",
    "60 ans ou plus",
)

# Census age bands after relabelling, in display order.
CENSUS_AGE_BANDS = ("0-19 ans", "20-39 ans", "40-59 ans", "60+ ans")

# Census bands that adults in the cohort can be compared with.
ADULT_AGE_BANDS = ("20-39 ans", "40-59 ans", "60+ ans")

# Cohort age group -> census band it falls in.
AGE_GROUP_TO_BAND = {
    "20-24 ans": "20-39 ans",
    "25-29 ans": "20-39 ans",
    "30-34 ans": "20-39 ans",
    "35-39 ans": "20-39 ans",
    "40-44 ans": "40-59 ans",
    "45-49 ans": "40-59 ans",
    "50-54 ans": "40-59 ans",
    "55-59 ans": "40-59 ans",
    "60 ans ou plus": "60+ ans",
}

UNKNOWN_GENDER = "Non renseigné"
UNKNOWN_GENDER_PLAIN = "Non renseigne"
STUDENT_GENDERS = ("F", "M", UNKNOWN_GENDER)
CENSUS_GENDERS = ("M", "F", "ALL")
BINARY_GENDERS = ("F", "M")

# Raw gender spellings (trimmed, upper-cased) and the code they stand for.
GENDER_ALIASES = {"H": "M", "HOMME": "M", "M": "M", "F": "F", "FEMME": "F"}

# Cohort region labels (trimmed, case-sensitive) rewritten to a canonical label.
STUDENT_REGION_ALIASES = {
    "Guadeloupe": "DROM",
    "Martinique": "DROM",
    "Réunion": "DROM",
    "La Réunion": "DROM",
    "Guyane": "DROM",
    "DOM": "DROM",
    "Auvergne-Rhone-Alpes": "Auvergne-Rhône-Alpes",
    "Bourgogne-Franche-Comte": "Bourgogne-Franche-Comté",
    "Centre-Val de Loire": "Centre-Val-de-Loire",
    "Grand-Est": "Grand Est",
    "Ile-de-France": "Île-de-France",
    "Pays-de-la-Loire": "Pays de la Loire",
    "Provence-Alpes-Cote-d-Azur": "Provence-Alpes-Côte d'Azur",
}

# Census region names (trimmed, case-sensitive) rewritten to a canonical label.
# Overseas rows become DROM through their is_drom flag instead.
CENSUS_REGION_ALIASES = {
    "Auvergne-Rhone-Alpes": "Auvergne-Rhône-Alpes",
    "Bourgogne-Franche-Comte": "Bourgogne-Franche-Comté",
    "Grand-Est": "Grand Est",
    "Ile-de-France": "Île-de-France",
    "Pays-de-la-Loire": "Pays de la Loire",
    "Provence-Alpes-Cote-d-Azur": "Provence-Alpes-Côte d'Azur",
}

# The census rewrites this name only when it is delivered without padding.
CENSUS_UNTRIMMED_ALIASES = {"Centre-Val de Loire": "Centre-Val-de-Loire"}

DROM_LABEL = "DROM"

# Overseas department codes listed by the census load audit.
OVERSEAS_DEPARTMENTS = ("971", "972", "973", "974", "976")

# Census measure columns: prefix -> gender code, suffix -> raw age band.
CENSUS_GENDER_PREFIXES = {"ensemble": "ALL", "hommes": "M", "femmes": "F"}
CENSUS_BAND_SUFFIXES = {
    "0_19": "0-19 ans",
    "20_39": "20-39 ans",
    "40_59": "40-59 ans",
    "60_74": "60-74 ans",
    "75_plus": "75+ ans",
}
# Raw census bands folded into one band by staging.
CENSUS_BAND_RELABEL = {"60-74 ans": "60+ ans", "75+ ans": "60+ ans"}

# Join statuses of the row-level student/census join and of the summary mart.
MATCH_STATUSES = ("matched", "etudiants_only", "insee_only")
MERGE_STATUSES = ("both", "left_only", "right_only")

REPRESENTATION_LABELS = ("Sur-representee", "Sous-representee", "Neutre")
