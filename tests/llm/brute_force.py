"""Slow and obvious versions of the operators, in plain Python, to hold the real ones against."""

import hashlib
import re
from collections import Counter
from itertools import combinations

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def spans(text: str | None, kinds: dict) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the matches that pass their kind's test, by start and then by kind."""
    found = [
        (kind, *match.span())
        for kind, (pattern, passes) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if passes(match)
    ]
    return sorted(found, key=lambda span: span[1])


def summarize_spans(text: str | None, kinds: dict) -> tuple:
    """The count of each kind, and the digest of the spans."""
    found = spans(text, kinds)
    counts = Counter(kind for kind, _, _ in found)
    return *(counts[kind] for kind in kinds), sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
    )


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text, word = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    lines = [line for line in text.split("\n") if re.search(word, line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {
        start + shift
        for start, window in enumerate(windows)
        if times[window] > 1
        for shift in range(8)
    }
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicate_lines(
    rows: list[tuple], limit: int = 5, spare_originals: bool = False
) -> list[tuple]:
    """doc_id, kept and the cleaned text for rows of (doc_id, text, host)."""

    def normal(line: str) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x20\x09-\x0D]+", re.sub("[0-9]+", "0", line.lower()))
        )

    def judged(doc_id: int, text: str, host: str | None, spared: bool) -> tuple:
        def stays(line: str) -> bool:
            holders = [
                row
                for row in rows
                if row[2] == host and normal(line) in map(normal, row[1].split("\n"))
            ]
            return (
                not normal(line)
                or len({row[1] for row in holders}) <= limit
                or spared
                and min(holders)[0] == doc_id
            )

        cleaned = "\n".join(filter(stays, text.split("\n")))
        (words, *_, repeated), left = text_statistics(text), len(normal(cleaned))
        depleted = left < words and (left < 20 or 2 * left < words)
        if depleted and spare_originals and not spared:
            return judged(doc_id, text, host, True)
        return (
            doc_id,
            words >= 20 and 100 * repeated <= 30 * words and not depleted,
            cleaned,
        )

    return [judged(*row, False) for row in rows]


def ascii_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )
    )


def compute_contamination(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple[int, int, list[str]]]:
    """n_words, n_hit and the sorted item ids of each text, by looking up every window of every length."""
    owners: dict[tuple, set] = {}
    for item_id, item in items:
        if length := min(window, len(words := ascii_words(item))):
            for start in range(len(words) - length + 1):
                owners.setdefault(words[start : start + length], set()).add(item_id)
    lengths, results = set(map(len, owners)), []
    for words in map(ascii_words, texts):
        hit, found = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := owners.get(words[start : start + length]):
                    hit.update(range(start, start + length))
                    found |= ids
        results.append((len(words), len(hit), sorted(map(str, found - {None}))))
    return results


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
    return {
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def find_similar_pairs(
    texts: list[str | None], threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """The similarity of every linked pair of positions, from comparing all pairs."""
    sets, links = list(map(shingles, texts)), {}
    for left, right in combinations(range(len(texts)), 2):
        common = len(sets[left] & sets[right])
        same = (texts[left] or "") == (texts[right] or "")
        if (
            jaccard := (
                1.0
                if same
                else common / max(len(sets[left]) + len(sets[right]) - common, 1)
            )
        ) >= threshold:
            links[left, right] = jaccard
    return links


def find_connected_components(edges) -> dict[int, set[int]]:
    """The component of each node that has an edge."""
    groups: dict[int, set[int]] = {}
    for left, right in edges:
        if right not in groups.get(left, ()):
            merged = groups.get(left, {left}) | groups.get(right, {right})
            groups.update(dict.fromkeys(merged, merged))
    return groups


def cluster_by_similarity(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """doc_id, class_id and n_links for rows of (doc_id, text)."""
    links = find_similar_pairs([text for _, text in rows], threshold)
    groups = find_connected_components(links)
    degrees = Counter(end for link in links for end in link)
    ids = [doc_id for doc_id, _ in rows]
    return [
        (
            doc_id,
            min(
                {ids[member] for member in groups.get(at, {at})} - {None}, default=None
            ),
            degrees[at],
        )
        for at, doc_id in enumerate(ids)
    ]


def compute_prefix_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and the digest of the ends."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    rows = []
    for prefix, ids in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        rows.append(
            (
                ids[0],
                len(prefix),
                members[prefix[:-1]][0] if prefix else None,
                len(ids),
                children[prefix],
                sum(not children[other] for other in below),
                sum(
                    (len(members[other]) - 1) * len(other[-1][1])
                    for other in below
                    if other
                ),
                sha256(
                    ",".join(
                        str(conv_id)
                        for conv_id in ids
                        if len(conversations[conv_id]) == len(prefix)
                    )
                ),
            )
        )
    return rows


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", (text or "").translate(_ASCII_LOWER))


def are_spelling_variants(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(word, other)) == 1
    deletions = (longer[:at] + longer[at + 1 :] for at in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def group_spelling_variants(
    occurrences: list[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """word, form, root, n, n_near and form_n, from comparing all pairs."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    near = {
        word: [other for other in sorted(counts) if are_spelling_variants(word, other)]
        for word in counts
    }
    commonest = {
        word: max(others, key=counts.get) for word, others in near.items() if others
    }
    forms = {
        word: other
        for word, other in commonest.items()
        if counts[other] >= 2 * counts[word]
    }

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            root(word),
            n,
            len(near[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]
