"""Allow or block URLs using pattern rules, without cross joining URLs and rules.

A pattern is a host followed by a path prefix, such as ``example.net/en/``. It also matches all subdomains. In either
part, ``*`` matches any characters and ``^`` matches a token boundary, where a token is a run of ASCII letters and
digits. For example, ``*^casino^*`` matches every host that contains the token ``casino``.

Each rule is indexed by one token that every matching URL must contain, choosing the least frequent in the input URLs.
URLs are joined to candidate rules on their tokens, and only the candidates' regular expressions are evaluated. Rules
are an ordinary DataFrame, so there can be millions of them.

A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Rows are deduplicated by id
and URL, treating nulls as equal. Rules with a null pattern or action are ignored. Other columns are not read. With no
pages the result is empty, and with no rules every page gets the default action.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import materialize
from vitalake.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "pattern string, action string, priority int"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"

# Added to every URL as the join key for rules that have no indexable token.
_CATCH_ALL_TOKEN = ""


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased ``host`` and the ``path`` without the query string or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its join key ``token``, the one least frequent across all ``pages``."""
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _to_regex(path, ".*"),
    )
    prefix_pattern = F.concat(
        host, F.when(path != "", F.concat(path, F.lit("*"))).otherwise("")
    )
    rule_tokens = rules.where("pattern IS NOT NULL AND action IS NOT NULL").select(
        "pattern",
        "action",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("regex"),
        F.explode_outer(
            F.regexp_extract_all(prefix_pattern, F.lit(_WHOLE_TOKEN_PATTERN), 0)
        ).alias("token"),
    )
    token_counts = (
        _with_tokens(pages.select(*split_url("url"))).groupBy("token").count()
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return (
        lookup_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("pattern", "action", "priority", "regex")
        .agg(F.coalesce(rarest_token, F.lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_action: str = ALLOW
) -> DataFrame:
    """Return ``host``, ``path``, the matched ``pattern`` (or null) and ``verdict`` for each ``page_id`` and ``url``.

    ``rules`` must follow ``RULE_SCHEMA``. If several rules match, the highest priority takes precedence, then the
    longest pattern, then block over allow.
    """
    rule_index = materialize(index_rules(rules, pages))
    candidates = lookup_join(
        _with_tokens(pages.select("page_id", "url", *split_url("url"))),
        rule_index,
        ["token"],
        "left",
    )
    rank = F.struct(
        "priority", F.length("pattern"), F.col("action") == BLOCK, "pattern", "action"
    )
    match_rank = F.when(F.regexp_like(F.concat("host", "path"), "regex"), rank)
    best_matches = candidates.groupBy("page_id", "url", "host", "path").agg(
        F.max(match_rank).alias("rule")
    )
    verdict = F.coalesce("rule.action", F.lit(default_action)).alias("verdict")
    return best_matches.select(
        "page_id", "url", "host", "path", "rule.pattern", verdict
    )


def _with_tokens(pages: DataFrame) -> DataFrame:
    tokens = F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(_TOKEN_PATTERN), 0)
    )
    return pages.withColumn(
        "token", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN))
    )


def _to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
