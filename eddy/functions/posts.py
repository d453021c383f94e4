"""Social-post fields from JSON message values, parsed once into Spark's binary VARIANT form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = r"#[A-Za-z0-9_]+"


def parsed(value: Column) -> Column:
    """VARIANT of a JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(value)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """The object has ``key``, even when its value is JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``, null unless it is a JSON string."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(v, path, "string"))


def is_post(v: Column) -> Column:
    """A post: a JSON object with a 'user' key and a string 'text'."""
    return is_object(v) & has_key(v, "user") & string_at(v, "$.text").isNotNull()


def user_lang(v: Column) -> Column:
    """user.lang when user is an object with a string lang, else 'unknown'."""
    return F.coalesce(string_at(v, "$.user.lang"), F.lit("unknown"))


def hashtags(text: Column) -> Column:
    """Every '#' + ASCII word match, left to right, case and repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG), 0)
