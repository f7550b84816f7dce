"""PII kinds and the regex, gazetteer and context labelers (labeling functions) that vote on their candidates."""

import re
from collections.abc import Callable, Collection
from typing import NamedTuple

from tidebook.llm import pii_gazetteers as lists
from tidebook.llm.pii_candidates import (
    SpanFinder,
    emails,
    is_card_number,
    is_iban,
    is_ip_address,
    is_phone_number,
    regex_finder,
)

AGAINST, ABSTAIN, FOR = -1, 0, 1


class Mention(NamedTuple):
    """A candidate's text, its lowercased words, and the lowercased context before and after it."""

    text: str
    words: list[str]
    before: str
    after: str


Labeler = Callable[[Mention], int]


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII. `find` only runs on texts that match the cheap RE2 prefilter `hint`.

    `prior` is the expected fraction of candidates that are PII. Candidates of a `base` kind are always reported.
    """

    name: str
    hint: str
    find: SpanFinder
    prior: float
    labelers: dict[str, Labeler]
    base: bool = False


def regex_labeler(pattern: str, vote: int = FOR, otherwise: int = ABSTAIN) -> Labeler:
    """Build a labeler that returns `vote` if the entire candidate matches `pattern`."""
    compiled = re.compile(pattern)
    return lambda mention: vote if compiled.fullmatch(mention.text) else otherwise


def gazetteer_labeler(
    gazetteer: Collection[str],
    word_slice: slice = slice(None),
    vote: int = FOR,
    otherwise: int = ABSTAIN,
) -> Labeler:
    """Build a labeler that returns `vote` if any candidate word selected by `word_slice` is in `gazetteer`."""
    return lambda mention: (
        vote
        if any(word in gazetteer for word in mention.words[word_slice])
        else otherwise
    )


def context_labeler(cues: str, vote: int = FOR, reach: int = 3) -> Labeler:
    """Build a labeler that returns `vote` if one of the `|`-separated cues is within the preceding `reach` words."""
    compiled = re.compile(rf"\b(?:{cues})(?:\W+\w+){{0,{reach - 1}}}\W+$")
    return lambda mention: vote if compiled.search(mention.before) else ABSTAIN


def followed(cues: str, vote: int = FOR) -> Labeler:
    """Build a labeler that returns `vote` if one of the `|`-separated cues directly follows the candidate."""
    compiled = re.compile(rf"\W+(?:{cues})\b")
    return lambda mention: vote if compiled.match(mention.after) else ABSTAIN


def coalesce_labelers(*labelers: Labeler) -> Labeler:
    """Combine labelers into one that returns the first non-abstaining vote.

    Alternative labelers for the same evidence must share a single vote to be weighted correctly.
    """
    return lambda mention: next(
        filter(None, (labeler(mention) for labeler in labelers)), ABSTAIN
    )


def _vote_against_embedded(mention: Mention) -> int:
    """Vote against candidates that are part of a longer code or number."""
    is_embedded = re.search(r"(?:\w|\d[.,/-]|[$€£])$", mention.before[-2:]) or re.match(
        r"\w|[.,/-]\d|%", mention.after
    )
    return AGAINST if is_embedded else ABSTAIN


_FIRST = slice(1)
_LAST = slice(-1, None)
_REST = slice(1, None)
_CAPITALISED_WORD = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_AT = r" ?[\[(]at[\])] ?| at "
_DOT = r" ?[\[(]dot[\])] ?| dot "

_NUMBER_CONTEXT_LABELERS = {
    "glued": _vote_against_embedded,
    "reference cue": context_labeler(
        "order|invoice|isbn|serial|part|sku|ref|build|version|tracking|item|total",
        AGAINST,
    ),
}
_MAIL_LABELERS = {
    "provider": gazetteer_labeler(lists.MAIL_PROVIDERS, _REST),
    "top-level domain": gazetteer_labeler(
        lists.TOP_LEVEL_DOMAINS, _LAST, otherwise=AGAINST
    ),
    "role mailbox": gazetteer_labeler(lists.ROLE_MAILBOXES, _FIRST, AGAINST),
    "mail cue": context_labeler("mail|email|contact|write|reach|correo|courriel"),
}
_PHONE_LABELERS = {
    "grouping": regex_labeler(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,5}[ .-]\d{4}|\+\d{1,3}(?: \d{2,8})+"
    ),
    "phone cue": context_labeler(
        "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|teléfono|téléphone|telefone"
    ),
    **_NUMBER_CONTEXT_LABELERS,
}
_IP_CONTEXT_LABELER = context_labeler("ip|ipv6|address|host|client|from")

PII_KINDS = (
    PiiKind("email", "@", emails, 0.9, _MAIL_LABELERS, base=True),
    PiiKind(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip_address),
        0.8,
        {
            "private range": regex_labeler(
                r"(?:0|10|127|192\.168|172\.(?:1[6-9]|2\d|3[01]))\..*", AGAINST, FOR
            ),
            "address cue": _IP_CONTEXT_LABELER,
            **_NUMBER_CONTEXT_LABELERS,
        },
        base=True,
    ),
    PiiKind(
        "card",
        r"(?:[0-9][ -]?){14}",
        regex_finder(r"[0-9](?:[ -]?[0-9]){13,}+", is_card_number),
        0.8,
        {
            "issuer prefix": regex_labeler(r"(?:4|5[1-5]|2[2-7]|3[04-8]|6[0245]).*"),
            "card cue": context_labeler(
                "card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte|cartão"
            ),
            **_NUMBER_CONTEXT_LABELERS,
        },
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
        0.9,
        _PHONE_LABELERS,
        base=True,
    ),
    PiiKind(
        "spelled_email",
        rf"[\[(]at[\])]|{_DOT}",
        regex_finder(
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT})[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[\w-]{{1,63}}+){{1,4}}",
            lambda text: bool(re.search(r"[\[(]| dot ", text)),
        ),
        0.5,
        {"brackets": regex_labeler(r".*[\[(]at[\])].*"), **_MAIL_LABELERS},
    ),
    PiiKind(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        regex_finder(
            r"(?:\([0-9]{2,4}\) ?|(?<![0-9])[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![0-9])"
        ),
        0.3,
        _PHONE_LABELERS,
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}",
        regex_finder(
            r"(?<![0-9])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])"
        ),
        0.3,
        {
            "unissued range": regex_labeler(
                r"(?:000|666|9..)-.*|.*-00-.*|.*-0000", AGAINST, FOR
            ),
            "id cue": context_labeler("ssn|social security|cpf|tax id|taxpayer"),
            **_NUMBER_CONTEXT_LABELERS,
        },
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        regex_finder(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        0.3,
        {
            "check digits": lambda mention: FOR if is_iban(mention.text) else AGAINST,
            "country": gazetteer_labeler(
                lists.IBAN_COUNTRIES, _FIRST, otherwise=AGAINST
            ),
            "account cue": context_labeler(
                "iban|account|transfer|konto|compte|cuenta|conta"
            ),
        },
    ),
    PiiKind(
        "ipv6",
        r"(?:[0-9A-Fa-f]{1,4}::?){3}",
        regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        0.4,
        {
            "global range": regex_labeler(
                r"[23]\w{3}(?:(?::\w+){7}|(?::\w+)*:(?::\w+)+)", otherwise=AGAINST
            ),
            "address cue": _IP_CONTEXT_LABELER,
        },
    ),
    PiiKind(
        "birth_date",
        r"[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
        regex_finder(
            r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])"
        ),
        0.15,
        {
            "living memory": regex_labeler(
                r"(?:19|20)\d\d-.*|.*(?:19|20)\d\d", ABSTAIN, AGAINST
            ),
            "birth cue": context_labeler(
                "born|birth|birthday|dob|geboren|né|née|nacido|nacida|nascimento"
            ),
            "event cue": context_labeler(
                "published|updated|posted|released|due|since|until|accessed", AGAINST
            ),
        },
    ),
    PiiKind(
        "address",
        r"[0-9],? [A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ]",
        regex_finder(rf"\b[0-9]{{1,5}},?(?: {_CAPITALISED_WORD}\b){{2,4}}"),
        0.2,
        {
            "street type": gazetteer_labeler(lists.STREET_TYPES, otherwise=AGAINST),
            "home cue": context_labeler(
                "lives|live|living|resides|address|ship|deliver|wohnt|habite|vive"
            ),
            "glued": _vote_against_embedded,
        },
    ),
    PiiKind(
        "name",
        rf"(?:[A-ZÀ-Þ][a-zß-ÿ]+|(?:{_TITLES})\.) [A-ZÀ-Þ][a-zß-ÿ]",
        regex_finder(
            rf"\b(?:(?:{_TITLES})\.? ({_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}})"
            rf"|({_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,3}}))\b"
        ),
        0.15,
        {
            "stutter": regex_labeler(r"(\w+) \1\b.*", AGAINST),
            "known name": coalesce_labelers(
                gazetteer_labeler(lists.GIVEN_NAMES, slice(-1)),
                gazetteer_labeler(lists.FAMILY_NAMES, _LAST),
            ),
            "impersonal word": gazetteer_labeler(lists.IMPERSONAL_WORDS, vote=AGAINST),
            "person cue": coalesce_labelers(
                context_labeler(
                    f"{_TITLES.lower()}|dear|name is|name|signed|sincerely|regards",
                    reach=1,
                ),
                followed("said|says|wrote|told|lives|was born|aged"),
            ),
        },
    ),
)
BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)
