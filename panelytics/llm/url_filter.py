"""Filter URLs with allow and block rules, using only DataFrame operations.

Matching every rule's regex against every URL would need a cross join. Instead, each rule is indexed
by one literal token that any matching URL must contain, choosing the rarest in the input URLs.
URLs are joined to this index on their tokens, and only the candidate rules are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from panelytics.llm.rows import pack_rows, unpack_rows
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip rule tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL as the fallback join key for rules that have no complete token.
_WILDCARD_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (or null) and `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased. The path
    continues to `?`, `#` or the end. Both are empty for a null URL or one without `://`.

    `rules` has a `rule` like `example.org/news/` and a `verdict`, allow or block. A rule matches
    its host and all subdomains by path prefix. `*` matches any characters, except `/` in a host.
    The longest matching rule takes precedence, then block over allow, then the last in code point
    order. If no rule matches, the verdict is `default`.

    Duplicate pages are preserved and duplicate rules count once. Null or empty rules are ignored,
    and an invalid verdict raises an error. Empty `pages` gives an empty result.
    """
    return unpack_rows(
        _apply_rules(pages, rules, default, url_column),
        "host",
        "path",
        "rule",
        "verdict",
    )


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    return unpack_rows(
        _apply_rules(pages, rules, default, url_column).filter("verdict = 'allow'")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each `rule` with its `verdict`, `regex` and least frequent `token` in `url_tokens`."""
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(concat(lit("The verdict must be allow or block for "), "rule"))
    )
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    # A rule's path is a prefix, so treat it as ending in a wildcard.
    literals = _extract_tokens(
        concat(host, lit("/"), path, lit("*")), _WHOLE_TOKEN_PATTERN
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = rules.filter(col("rule") != "").select(
        "rule",
        verdict.alias("verdict"),
        regex.alias("regex"),
        explode(literals).alias("token"),
    )
    matched_tokens = lookup_join(
        url_tokens.select("token"), rule_tokens.select("token").distinct(), ["token"]
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        lookup_join(
            rule_tokens, matched_tokens.groupBy("token").count(), ["token"], "left"
        )
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, url_column: str
) -> DataFrame:
    if default not in VERDICTS:
        raise ValueError(f"The default verdict is allow or block, not {default!r}.")
    url = coalesce(col(url_column), lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    packed_pages = pack_rows(pages, host=host, path=path).withColumn(
        "address", concat("host", "path")
    )

    url_tokens = checkpoint(packed_pages.select("address").distinct()).withColumn(
        "token", explode(_extract_tokens(col("address"), _TOKEN_PATTERN))
    )
    candidates = lookup_join(url_tokens, index_rules(rules, url_tokens), ["token"])
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
    return lookup_join(packed_pages, best_matches, ["address"], "left").fillna(
        {"verdict": default}
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), array(lit(_WILDCARD_TOKEN))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
