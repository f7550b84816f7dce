"""Tests for URL parsing, rule precedence and the URL classifier. All sites are fictional."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, get_physical_plan, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    get_preserved_columns,
    prose,
    add_colliding_columns,
)
from tidebook.llm.queries import URL_RULES, url_verdicts
from tidebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    NUM_FEATURES,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tidebook.llm.url_labels import ALLOWED_WORDS, BLOCKED_WORDS, build_seed_labels

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"
RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/ab/"),
    UrlRule(BLOCK, "ab.org", "/"),
)


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs in which blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site, page, neutral_word = prose((seed, i), 3).split(" ")
        word = (
            rng.choice(["casino", "pills", "jackpot"]) if i % 3 == 0 else neutral_word
        )
        host, path = rng.choice([(site + word, page), (site, f"{page}-{word}")])
        rows.append((f"https://{host}.example.com/{path}", i % 3 == 0))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*make_labelled_urls(1, 300), (None, True), ("https://x.test/", None)],
        )
    )


def test_classifies_unseen_sites_accurately_without_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(2, 600)), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 590
    assert "Exchange" not in get_physical_plan(classified_df)


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model, as_table):
    cases = {
        "HTTP://WWW.Example.NET/en/Casino?q=/x#y": (
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "https://example.net?next=/en/": ("example.net", "", None, ALLOW),
        "https://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "https://ab.org/ab/": ("ab.org", "/ab/", "ab.org/", BLOCK),
        "x://É.test/to/http://example.net/": (
            "É.test",
            "/to/http://example.net/",
            None,
            ALLOW,
        ),
        "https://bestcasino.example.com/": ("bestcasino.example.com", "/", None, BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = make_df(spark, RULES_SCHEMA, RULES) if as_table else RULES
    classified_df = classify_urls(
        make_df(spark, "url string", zip(cases)), model, rules
    )
    assert {
        url: tuple(rest)
        for url, *rest in values(
            classified_df, "url", "host", "path", "rule", "verdict"
        )
    } == cases


def test_large_rules_table_matches_brute_force(spark, model, no_broadcast):
    rng = random.Random(4)

    def generate_host_path() -> tuple[str, str]:
        host = (
            "hot.test"
            if rng.random() < 0.4
            else ".".join([*rng.choices("abcdef", k=rng.randint(1, 3)), "test"])
        )
        return host, "/" + "".join(rng.choices("xyé/", k=rng.randint(1, 5)))

    def find_best_rule(host: str, path: str) -> tuple[str, str] | None:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return best_rule and (best_rule.host + best_rule.path, best_rule.verdict)

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_path()) for _ in range(600)
    ]
    host_paths = [generate_host_path() for _ in range(500)]
    pages_df = make_df(
        spark, "url string", [(f"https://{host}{path}",) for host, path in host_paths]
    )
    actual = values(
        classify_urls(pages_df, model, make_df(spark, RULES_SCHEMA, rules)),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [
        (host, path, rule and (rule, verdict)) for host, path, rule, verdict in actual
    ] == [(*host_path, find_best_rule(*host_path)) for host_path in sorted(host_paths)]


def test_url_verdicts_match_python_reference(spark, model, tmp_path):
    def parse_url(url: str) -> tuple[str, str]:
        host, slash, path = (
            url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
        )
        return host.encode().lower().decode(), slash + path

    def extract_ngrams(url: str) -> set[tuple[str, str]]:
        padded_parts = {
            name: f"^{part.lower()}$"
            for name, part in zip(("host", "path"), parse_url(url))
        }
        spans = (
            (name, start, n)
            for name, text in padded_parts.items()
            for n in (3, 4, 5)
            for start in range(len(text) - n + 1)
        )
        return {
            (name, padded_parts[name][start : start + n]) for name, start, n in spans
        }

    rng = random.Random(5)
    component_choices = (
        ["https://", "x://", "//"],
        ["", "Casino.", "É"],
        ["example.", "EXAMPLE.", "a."],
        ["net", "com", "org"],
    )
    suffixes = ["/en/", "/de/", "/fr/", "/", "?", "#", "pills", "://"]
    urls = [
        "".join(
            [
                *map(rng.choice, component_choices),
                *rng.choices(suffixes, k=rng.randrange(4)),
            ]
        )
        for _ in range(400)
    ]
    make_df(spark, "page_id bigint, url string", enumerate(urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    hashed_df = make_df(
        spark, "name string, gram string", set().union(*map(extract_ngrams, urls))
    ).select("*", F.hash("*"))
    buckets = {
        (name, ngram): hash_value % NUM_FEATURES
        for name, ngram, hash_value in hashed_df.collect()
    }
    verdicts_df = url_verdicts(
        spark,
        str(tmp_path),
        make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 300)),
    )
    for url, row in zip(urls, values(verdicts_df), strict=True):
        host, path = parse_url(url)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        probability = 1 / (
            1
            + math.exp(
                -model.bias
                - model.weights[
                    list({buckets[ngram] for ngram in extract_ngrams(url)})
                ].sum()
            )
        )
        verdict = rule.verdict if rule else BLOCK if probability > 0.5 else ALLOW
        assert row[1:] == (
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
            pytest.approx(probability),
        )


def test_seed_label_model_has_high_recall_on_seen_words_and_few_false_positives(spark):
    def compute_block_rates(split: int) -> list[float]:
        classified_df = classify_urls(
            build_seed_labels(
                spark, BLOCKED_WORDS[split::2], ALLOWED_WORDS[split::2], seed=1
            ),
            seed_model,
        )
        return [
            rate
            for _, rate in values(
                classified_df.groupBy("blocked").agg(
                    F.expr("avg(int(verdict = 'block'))")
                )
            )
        ]

    seed_model = train_url_model(
        build_seed_labels(spark, BLOCKED_WORDS[::2], ALLOWED_WORDS[::2])
    )
    (false_positive_rate, recall), (unseen_false_positive_rate, _) = map(
        compute_block_rates, range(2)
    )
    assert recall > 0.9 and max(false_positive_rate, unseen_false_positive_rate) < 0.1


def test_handles_malformed_rules_and_empty_rules_table(spark, model):
    rules = [
        (BLOCK, "a.test", None),
        (ALLOW, "a.test", ""),
        (None, "b.test", ""),
        ("ask", "b.test", ""),
        (BLOCK,),
    ]
    urls = [
        (1, "https://a.test"),
        (1, "https://a.test"),
        (2, "https://b.test/"),
        (3, f"x://{'a.' * 50_000}test"),
        (4,),
    ]
    pages_df = add_colliding_columns(make_df(spark, "page_id bigint, url string", urls))
    classified_df = classify_urls(pages_df, model, make_df(spark, RULES_SCHEMA, rules))
    assert get_preserved_columns(classified_df) == set(COLLIDING_COLUMNS) - {"host"}
    assert values(classified_df.where("rule IS NOT NULL"), "page_id", "verdict") == [
        (1, BLOCK),
        (1, BLOCK),
        (3, BLOCK),
    ]
    assert (
        values(classify_urls(pages_df, model, make_df(spark, RULES_SCHEMA, [])), "rule")
        == [None] * 5
    )


def test_handles_duplicate_long_urls_and_colliding_columns(spark, model):
    url = "https://example.com/" + "a" * 100_000 + "-casino"
    classified_df = classify_urls(
        add_colliding_columns(
            make_df(spark, "page_id bigint, url string", [(None, url)] * 2)
        ),
        model,
    )
    assert get_preserved_columns(classified_df) == set(COLLIDING_COLUMNS) - {"host"}
    assert values(classified_df, "verdict") == [BLOCK] * 2


def test_model_trained_on_empty_data_allows_urls_with_neutral_probability(spark):
    classified_df = classify_urls(
        make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(3, 1)),
        train_url_model(make_df(spark, LABELLED_URLS_SCHEMA, [])),
    )
    assert values(classified_df, "block_probability", "verdict") == [(0.5, ALLOW)]
