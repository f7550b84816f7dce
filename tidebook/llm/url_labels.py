"""Synthetic labelled URLs used as the URL filter's default training set until a team supplies its own.

All hosts are fictitious and use the reserved example domains. Blocked hosts contain a keyword typical of gambling,
drug, adult, tracking or scam sites. Allowed hosts use common words or, like most of the web, meaningless names.
A model trained on this data learns only these keywords and their substrings, and no other signal of a bad site.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.stacking import create_df_via_json

BLOCKED_WORDS = """
    ads adserver adult banner bets betting bonus casino cheap clicks crack escort free gamble jackpot keygen lottery
    payday pharma phish pills poker popup porn prize replica roulette scam sexcam slots spam track tracker viagra warez
    win xxx
    """.split()
ALLOWED_WORDS = """
    academy archive atlas bakery books botany chess city college cooking council daily dictionary docs energy forum
    garden gazette health heritage history journal kitchen language library maps mathematics museum music nature north
    observer physics poetry railway recipes research river school science station theatre travel university weather wiki
    """.split()
URLS_PER_WORD_LIST = 1000

_SUBDOMAINS = ("", "", "www.", "m.", "blog.", "shop.")
_BASE_DOMAINS = ("example.com", "example.org", "example.net")
_PATH_PREFIXES = ("", "/en", "/de", "/fr", "/es", "/pages")


def build_seed_labels(
    spark: SparkSession,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    allowed_words: Sequence[str] = ALLOWED_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Generate deterministic `(url, blocked)` rows. Both classes share the same subdomains and path prefixes."""
    rng, rows = random.Random(seed), []
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(URLS_PER_WORD_LIST)
    ]
    for words in (blocked_words, allowed_words, random_words):
        for _ in range(URLS_PER_WORD_LIST):
            parts = [
                rng.choice(words),
                rng.choice(rng.choice((words, allowed_words, random_words))),
            ][: rng.randint(1, 3)]
            site = rng.choice(("-", "")).join(rng.sample(parts, len(parts)))
            page = rng.choice(
                (rng.choice(words), str(rng.randrange(100_000)))
            ) + rng.choice(("", "/", ".html"))
            host = f"{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_BASE_DOMAINS)}"
            rows.append(
                (
                    f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}",
                    words is blocked_words,
                )
            )
    return create_df_via_json(spark, rows, "url string, blocked boolean")
