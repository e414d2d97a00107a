"""Parsing logged feed requests: GET query strings and POST JSON bodies.

Both produce ``user_id BIGINT``, ``tags STRING`` (the raw comma-separated tag
string) and ``valid BOOLEAN``, plus a short ``reason`` for invalid rows.
Everything stays in JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import strip_unicode_ws


def _percent_decode(c: Column) -> Column:
    # A '%' not followed by two hex digits is kept literally; '+' is a space;
    # bytes decode as UTF-8 (malformed sequences become U+FFFD).
    return F.url_decode(F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"))


def query_param(url: Column, name: str) -> tuple[Column, Column]:
    """(present, value) of query parameter ``name``; the last one wins.

    The query (after the first '?') splits at '&' into name=value pairs; a
    pair without '=' has the value ''. Values are percent-decoded and
    stripped of surrounding Unicode white space.
    """
    query = F.when(F.instr(url, "?") > 0, url.substr(F.instr(url, "?") + 1, F.length(url)))
    pairs = F.split(query, "&")
    matching = F.filter(
        pairs, lambda p: _percent_decode(F.substring_index(p, "=", 1)) == F.lit(name)
    )
    last = F.try_element_at(matching, F.lit(-1))
    raw_value = F.when(
        F.instr(last, "=") > 0, last.substr(F.instr(last, "=") + 1, F.length(last))
    ).otherwise(F.lit(""))
    present = last.isNotNull()
    return present, F.when(present, strip_unicode_ws(_percent_decode(raw_value)))


def _signed_int(text: Column, allow_ws: bool) -> Column:
    ws = r"\s*" if allow_ws else ""
    core = F.regexp_extract(text, rf"^{ws}([+-]?[0-9]+){ws}$", 1)
    return F.when(core != "", core.try_cast("bigint"))


def parse_get(df: DataFrame, url: str = "url") -> DataFrame:
    """Add user_id, tags, valid and reason parsed from a GET request URL.

    Intermediate values are separate projections, so each is computed once.
    """
    has_user, user_text = query_param(F.col(url), "userid")
    has_tag, tag_text = query_param(F.col(url), "tag")
    step = df.select(
        "*",
        has_user.alias("__hu"),
        user_text.alias("__ut"),
        has_tag.alias("__ht"),
        tag_text.alias("__tt"),
    ).withColumn("__uid", _signed_int(F.col("__ut"), allow_ws=False))
    reason = (
        F.when(~F.col("__hu"), F.lit("missing_userid"))
        .when(~F.col("__ht"), F.lit("missing_tag"))
        .when(F.col("__uid").isNull(), F.lit("bad_userid"))
    )
    return _finish(step.withColumn("reason", reason), "__uid", "__tt")


def parse_post(df: DataFrame, body: str = "body") -> DataFrame:
    """Add user_id, tags, valid and reason parsed from a POST request body.

    The body must be a JSON object (a repeated key takes its last value).
    ``userId`` may be a JSON integer, a JSON number (truncated toward zero) or
    a string holding an optionally signed decimal integer; ``userTags`` must
    be a JSON string.
    """
    step = df.select(
        "*",
        F.json_object_keys(F.col(body)).isNotNull().alias("__obj"),
        F.from_json(F.col(body), "userId VARIANT, userTags VARIANT").alias("__p"),
    )
    uid, tags = F.col("__p.userId"), F.col("__p.userTags")
    uid_type = F.schema_of_variant(uid)
    user_id = F.when(
        uid_type == "STRING", _signed_int(F.try_variant_get(uid, "$", "string"), allow_ws=True)
    ).when(
        uid_type.isin("BIGINT", "DOUBLE") | uid_type.startswith("DECIMAL"),
        F.try_variant_get(uid, "$", "bigint"),
    )
    tag_text = F.when(F.schema_of_variant(tags) == "STRING", F.try_variant_get(tags, "$", "string"))
    step = step.withColumn("__uid", user_id).withColumn("__tt", tag_text)
    reason = (
        F.when(~F.coalesce(F.col("__obj"), F.lit(False)), F.lit("bad_json"))
        .when(F.col("__p.userId").isNull(), F.lit("missing_userId"))
        .when(F.col("__uid").isNull(), F.lit("bad_userId"))
        .when(F.col("__tt").isNull(), F.lit("bad_userTags"))
    )
    return _finish(step.withColumn("reason", reason), "__uid", "__tt")


def _finish(df: DataFrame, uid: str, tags: str) -> DataFrame:
    valid = F.col("reason").isNull()
    out = df.withColumn("valid", valid).withColumn("user_id", F.when(valid, F.col(uid))).withColumn(
        "tags", F.when(valid, F.col(tags))
    )
    return out.drop(*[c for c in out.columns if c.startswith("__")])
