"""Display text of translated names.

An ERP stores a translatable name either as plain text or as a JSON object
from locale code to text. The display text is the preferred locale's value
when it is a non-empty string; otherwise the value of the first key, with
keys ordered by byte length and then bytewise (the order of a binary JSON object),
even if that value is empty or null; ``''`` for an empty object. Anything
that is not a JSON object passes unchanged. All of it is built from Spark
expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOCALE = "en_US"

_TRANSLATIONS = "array<map<string,string>>"


def translation_map(name: Column) -> Column:
    """The locale -> text map of a JSON object name; NULL for anything else."""
    # In brackets, only a whole object gives a list of one; text after it does not parse, unless
    # it starts with a bracket of its own. As a value of another object, such text does not parse either.
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), name, F.lit("]")), _TRANSLATIONS, strict)
    inner = F.from_json(F.concat(F.lit('{"x":'), name, F.lit("}")), "map<string,map<string,string>>", strict)
    keys = F.array_distinct(F.map_keys(listed[0]))
    once = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(listed[0], k)))
    return F.when(name.rlike(r"^\s*\{") & (F.size(listed) == 1) & (F.size(inner) == 1), once)


def display_name(name: Column, locale: str = DEFAULT_LOCALE) -> Column:
    """Resolve a stored name to its display text (see the module docstring)."""
    translations = translation_map(name)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(name), f"$['{locale}']", "variant"))
    preferred = F.when(F.coalesce(kind, F.lit("STRING")) == "STRING", F.try_element_at(translations, F.lit(locale)))
    first = F.array_min(
        F.transform(
            F.map_entries(translations),
            lambda e: F.struct(F.octet_length(e["key"]).alias("n"), e["key"].alias("k"), e["value"].alias("v")),
        )
    )["v"]
    resolved = (
        F.when(F.length(preferred) > 0, preferred)
        .when(F.size(translations) > 0, first)
        .otherwise(F.lit(""))
    )
    return F.when(translations.isNull(), name).otherwise(resolved)


def translation_rows(name: Column) -> Column:
    """An array of (locale, text) rows: one per key of a JSON object name,
    a single (NULL, name) row for any other non-NULL name, none for NULL."""
    translations = translation_map(name)
    entries = F.transform(
        F.map_entries(translations),
        lambda e: F.struct(e["key"].alias("locale"), e["value"].alias("text")),
    )
    plain = F.array(F.struct(F.lit(None).cast("string").alias("locale"), name.alias("text")))
    return (
        F.when(name.isNull(), F.array().cast("array<struct<locale:string,text:string>>"))
        .when(translations.isNull(), plain)
        .otherwise(entries)
    )
