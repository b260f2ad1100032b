"""Text harmonisation as native Column expressions.

All functions build Catalyst expressions (no Python UDF), so they stay
inside whole-stage code generation and are evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import domains as D


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str, blank_to_null: bool = False) -> Column:
    """Trims U+0020 spaces only; optionally turns the empty result into NULL."""
    t = F.trim(col(c))
    return F.nullif(t, F.lit("")) if blank_to_null else t


def _mapped(c: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """`CASE c WHEN k THEN v ... ELSE default END` over a mapping."""
    out = None
    for raw, canonical in mapping.items():
        out = (F.when(c == raw, F.lit(canonical)) if out is None
               else out.when(c == raw, F.lit(canonical)))
    return default if out is None else out.otherwise(default)


def normalize_age_group(c: Column | str) -> Column:
    """Trimmed age group; '30 à 34 ans' -> '30-34 ans'; anything starting '60'
    -> '60 ans ou plus'. Other spellings such as '25 à 29 ans' pass unchanged."""
    t = F.trim(col(c))
    return (F.when(t == "30 à 34 ans", F.lit("30-34 ans"))
            .when(t.startswith("60"), F.lit("60 ans ou plus"))
            .otherwise(t))


def harmonize_gender(c: Column | str,
                     aliases: Mapping[str, str] = D.GENDER_ALIASES,
                     unknown: str = D.UNKNOWN_GENDER) -> Column:
    """Trimmed, upper-cased spelling mapped to F or M; everything else,
    NULL included, becomes the unknown label."""
    u = F.upper(F.trim(col(c)))
    return F.coalesce(_mapped(u, aliases, F.lit(None).cast("string")), F.lit(unknown))


def harmonize_region(c: Column | str,
                     aliases: Mapping[str, str] = D.STUDENT_REGION_ALIASES) -> Column:
    """Cohort region: trimmed, aliases applied case-sensitively, blank -> NULL.
    Labels outside the alias table (e.g. 'Mayotte', 'La Reunion') pass through."""
    t = F.trim(col(c))
    return _mapped(t, aliases, F.nullif(t, F.lit("")))


def harmonize_census_region(name: Column | str, is_drom: Column | str,
                            aliases: Mapping[str, str] = D.CENSUS_REGION_ALIASES,
                            untrimmed_aliases: Mapping[str, str] = D.CENSUS_UNTRIMMED_ALIASES,
                            drom_label: str = D.DROM_LABEL) -> Column:
    """Census region: overseas rows -> DROM first; then trimmed aliases; the
    untrimmed-only aliases compare the name as delivered, so a padded
    'Centre-Val de Loire ' stays 'Centre-Val de Loire'; blank -> NULL."""
    raw = col(name)
    t = F.trim(raw)
    out = F.when(col(is_drom) == 1, F.lit(drom_label))
    # Aliases are tested in the order trimmed table, then untrimmed table;
    # the two tables share no key, so the order does not change results.
    for k, v in aliases.items():
        out = out.when(t == k, F.lit(v))
    for k, v in untrimmed_aliases.items():
        out = out.when(raw == k, F.lit(v))
    return out.otherwise(F.nullif(t, F.lit("")))


def age_band(c: Column | str,
             mapping: Mapping[str, str] = D.AGE_GROUP_TO_BAND) -> Column:
    """Cohort five-year age group -> census band; other values -> NULL."""
    return _mapped(col(c), mapping, F.lit(None).cast("string"))


def relabel(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Maps listed values and keeps the rest."""
    c = col(c)
    return _mapped(c, mapping, c)


def try_number(c: Column | str, integral: bool = True) -> Column:
    """Text to number, NULL on failure.

    integral=True parses a decimal number and rounds it half away from zero
    to an integer ('2023.0' -> 2023, '2O24' -> NULL); integral=False keeps
    fractions as a double, with NaN turned into NULL.
    """
    t = F.trim(col(c).cast("string"))
    if integral:
        return t.try_cast("decimal(38,0)").try_cast("bigint")
    d = t.try_cast("double")
    return F.when(~F.isnan(d), d)


# Whitespace removed when exported marts are read back: every Unicode space, not just U+0020.
_UNICODE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_all_space(c: Column | str) -> Column:
    """Strips every kind of leading and trailing whitespace, no-break space included."""
    return F.regexp_replace(col(c), _UNICODE_SPACE, "")


def normalize_region(c: Column | str) -> Column:
    """Report-side region cleaning: strip all whitespace, then replace the
    substring 'Centre-Val de Loire' with the hyphenated form."""
    return F.replace(strip_all_space(c), F.lit("Centre-Val de Loire"), F.lit("Centre-Val-de-Loire"))


def normalize_gender(c: Column | str) -> Column:
    """Report-side gender cleaning: strip, then exactly 'H'/'HOMME' -> 'M' and
    'FEMME' -> 'F'; case-sensitive, other values pass through."""
    s = strip_all_space(c)
    return (F.when(s.isin("H", "HOMME"), F.lit("M"))
            .when(s == "FEMME", F.lit("F"))
            .otherwise(s))


def gender_or_unknown(c: Column | str, known: Sequence[str] = D.BINARY_GENDERS,
                      unknown: str = D.UNKNOWN_GENDER_PLAIN) -> Column:
    """Keeps F and M; anything else becomes 'Non renseigne' (no accent)."""
    c = col(c)
    return F.when(c.isin(*known), c).otherwise(F.lit(unknown))


def contains_ci(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test; NULL does not match. Accents are not folded."""
    return F.coalesce(F.lower(col(c)).contains(text.lower()), F.lit(False))
