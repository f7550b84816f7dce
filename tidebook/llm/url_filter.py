"""Allow or block pages by URL: explicit rules first, then a classifier on the character n-grams of host and path.

Parsing, feature hashing and scoring use built-in Spark functions. A shuffle is needed only for a DataFrame of rules.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.corpus import enrich_with_lookup, deterministic_random, sanitize_text
from tidebook.llm.logistic import LinearModel, fit_logistic
from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint_as_parquet

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**16

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_PATH_PATTERN, 2)


def url_features(host: Column, path: Column) -> Column:
    """Return the distinct hash buckets of all character n-grams, using separate namespaces for host and path."""

    def hash_ngrams(component: Column, namespace: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(component), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
                for n in GRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(NUM_FEATURES)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams(host, "host"), hash_ngrams(path, "path"))
    )


def train_url_model(
    labeled_urls: DataFrame, max_examples: int = 20_000, penalty: float = 1.0
) -> LinearModel:
    """Fit a logistic regression to a small DataFrame of `url` and boolean `blocked`.

    Rows with a null in either column are dropped, and duplicate rows add weight. Larger inputs are deterministically
    sampled down to `max_examples`. Empty input produces a model that scores every URL 0.5.
    """
    sample = (
        labeled_urls.select("url", "blocked")
        .dropna()
        .orderBy(deterministic_random("url", "blocked"))
        .limit(max_examples)
    )
    url = sanitize_text("url")
    examples = sample.select(
        url_features(url_host(url), url_path(url)), F.col("blocked").cast("double")
    ).collect()
    return fit_logistic(
        [row[0] for row in examples],
        [row[1] for row in examples],
        NUM_FEATURES,
        penalty,
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, block_probability, rule and verdict to `pages`, replacing any columns of the same name.

    `rules` is a short list, or a DataFrame of any size with the columns of `UrlRule`, such as a public blocklist. In a
    DataFrame, a null path is treated as empty, and rows with a null host or a verdict other than `allow` or `block`
    are ignored.

    The longest matching rule takes precedence and is reported in `rule`; ties go to the longer host, then to `block`.
    If no rule matches, a URL is blocked when its probability exceeds `threshold`. A null URL, or one without `://`,
    has an empty host and path and gets the model's base rate. All rows are preserved, including duplicates. URLs are
    never truncated, and empty input returns an empty result.
    """
    parsed = pages.withColumns(
        {"host": url_host(sanitize_text("url")), "path": url_path(sanitize_text("url"))}
    )
    scored = parsed.withColumn(
        "block_probability",
        model.probability(url_features(F.col("host"), F.col("path"))),
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )

    def build_verdict_columns(best_rule: Column) -> dict[str, Column]:
        return {
            "rule": best_rule.rule,
            "verdict": F.coalesce(best_rule.verdict, predicted_verdict),
        }

    if isinstance(rules, DataFrame):
        join_key = F.struct("host", "path")
        return enrich_with_lookup(
            scored,
            join_key,
            _best_rule_from_table(parsed.select(join_key.alias("key")), rules),
            build_verdict_columns,
        )
    return scored.withColumns(build_verdict_columns(_best_rule_from_list(rules)))


def _best_rule_from_list(rules: Sequence[UrlRule]) -> Column:
    """Return a (rule, verdict) struct for the best match on a row's `host` and `path`, or null if no rule matches."""
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _best_rule_from_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return key, rule and verdict for each distinct `key` (a struct of host and path) that matches a row of `rules`.

    Each URL is exploded to its parent domains, then to one path prefix per prefix length in that domain's rules. Both
    lookups are equi-joins, so a host with a million rules costs little more per URL than a host with one.
    """
    valid_rules = rules.where(F.col("verdict").isin(ALLOW, BLOCK) & F.isnotnull("host"))
    grouped_rules = valid_rules.groupBy(
        F.col("host").alias("domain"), sanitize_text("path").alias("prefix")
    )
    verdicts = checkpoint_as_parquet(
        grouped_rules.agg(F.max("verdict").alias("verdict")), "rules"
    )
    prefix_lengths = verdicts.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = verdicts.agg(F.max(_count_domain_labels("domain"))).first()[0] or 1

    depths = F.sequence(
        F.lit(1), F.least(_count_domain_labels("key.host"), F.lit(max_labels))
    )
    parent_domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", "key.host", F.lit("."), -depth
        ),
    )
    domain_matches = join_dimension(
        urls.withColumn("domain", F.explode(parent_domains)),
        prefix_lengths,
        ["domain"],
        "inner",
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("key.path", length))
    )
    candidates = domain_matches.select(
        "key", "domain", F.explode(prefixes).alias("prefix")
    )
    matches = join_dimension(
        candidates, verdicts, ["domain", "prefix"], "inner"
    ).withColumn("rule", F.concat("domain", "prefix"))
    best_rule = F.max(
        F.struct(F.length("rule"), F.length("domain"), "rule", "verdict")
    ).alias("best")
    return (
        matches.groupBy("key").agg(best_rule).select("key", "best.rule", "best.verdict")
    )


def _count_domain_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
