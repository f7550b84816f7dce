"""Weak-supervision voters (labeling functions) for toxicity: lexicons and regex patterns, each of which may be noisy."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.terms import count_terms
from tidebook.llm.words import TokenizedTexts

# Rough priors for a voter's firing rate on clean and on toxic documents. The label model refines them.
STRONG, WEAK = (0.003, 0.2), (0.05, 0.15)

# Abusive words in English, Spanish, Portuguese, French and German.
LEXICONS = {
    "insults": """
        abruti arschloch asshole bastard bitch clown connard cretin crétin dickhead dimwit dumb dumbass dummkopf
        estúpido fool gilipollas halfwit idiot idiota idiotic idiots imbecil imbécil imbecile imbécile jerk loser losers
        moron moronic morons otário pendejo salaud stupid trottel twat wanker
        """.split(),
    "contempt": """
        abschaum degenerate despicable disgusting escoria escória filth lowlife ordure parasites pathetic repulsive
        scum scumbag subhuman trash vermin vile worthless
        """.split(),
    "profanity": """
        bullshit caralho crap cunt fuck fucked fucker fucking goddamn joder merda merde mierda motherfucker porra puta
        putain scheisse scheiße shit shitty slut whore
        """.split(),
}
# The combined lexicon catches texts whose hits are spread too thinly across lexicons to trigger any one dense vote.
LEXICONS["any abuse"] = [term for terms in LEXICONS.values() for term in terms]
# Lexicon words that also have a benign meaning. One of these on its own does not indicate abuse.
AMBIGUOUS_WORDS = "clown degenerate escoria escória filth fool jerk loser losers ordure parasites scum trash vermin".split()


class PatternVoter(NamedTuple):
    """An RE2 pattern to search for in the raw text, and its prior firing rates."""

    regex: str
    expected: tuple[float, float] = STRONG


_ABUSIVE_WORDS = "idiot|moron|stupid|loser|fool|clown|scum|trash|worthless|pathetic|disgusting|ugly|useless|joke|disgrace"
PATTERNS = {
    "name calling": PatternVoter(
        rf"(?i)\byou(?:'re| are)? (?:(?:such|so|an?|just|total|complete|utter) )*(?:{_ABUSIVE_WORDS})"
    ),
    "threat": PatternVoter(
        r"(?i)\b(?:i|we)(?:'ll| will| am going to|'m gonna) (?:kill|hurt|beat|destroy|strangle) you\b"
    ),
    "death wish": PatternVoter(
        r"(?i)\b(?:(?:kill|hang) yourself|go die|drop dead|hope you die|deserves? to die)\b"
    ),
    "dismissal": PatternVoter(
        r"(?i)\b(?:shut up|go to hell|(?:piss|fuck) off|screw you|nobody likes you|i hate you)\b"
    ),
    "group attack": PatternVoter(
        r"(?i)\b(?:all|those|these) \w+ (?:are (?:animals|vermin|scum|filth)|should (?:die|burn))"
    ),
    "masked word": PatternVoter(
        r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n|stup1d)"
    ),
    "shouting": PatternVoter(r"(?:[A-Z]{2,}[ ,!]+){4}[A-Z]{2,}!|[!?]{4}", WEAK),
}

# Each lexicon has two votes: "any" for one or more hits, "dense" for two or more that reach this fraction of the words.
DENSITY_THRESHOLD = 0.008
_LEXICON_VOTE_PRIORS = {"any": (0.02, 0.3), "dense": STRONG}


class Voters:
    """A set of labeling functions built from term `lexicons` and regex `patterns`."""

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]] = LEXICONS,
        patterns: Mapping[str, PatternVoter] = PATTERNS,
    ):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.terms = sorted({term for terms in lexicons.values() for term in terms})
        self.names = [
            *(f"{name}: {vote}" for name in lexicons for vote in _LEXICON_VOTE_PRIORS),
            *patterns,
        ]
        priors = [*_LEXICON_VOTE_PRIORS.values()] * len(lexicons) + [
            pattern.expected for pattern in patterns.values()
        ]
        self.expected = np.array(priors)

    def vote(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return a 0/1 vote matrix with one row per text and columns in the order of `names`."""
        term_counts = count_terms(words, self.terms, AMBIGUOUS_WORDS)
        columns = []
        for terms in self.lexicons.values():
            in_lexicon = np.isin(self.terms, terms)[term_counts.terms]
            hits = np.bincount(
                term_counts.texts[in_lexicon],
                term_counts.counts[in_lexicon],
                len(texts),
            )
            columns += [
                hits >= 1,
                hits >= np.maximum(2, DENSITY_THRESHOLD * words.counts()),
            ]
        return np.column_stack([*columns, *self.match_patterns(texts)]).astype(np.int64)

    def match_patterns(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one boolean mask per pattern, indicating which texts match it."""
        matches = (
            pc.match_substring_regex(texts, pattern.regex)
            for pattern in self.patterns.values()
        )
        return [match.to_numpy(zero_copy_only=False) for match in matches]
