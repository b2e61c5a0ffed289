"""PII entity types and the noisy labeling functions that vote on their candidate spans.

Every pattern runs in time linear in the text length: quantifiers are possessive or bounded, and
lookbehinds prevent a match from being retried in the middle of a run.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.arrays import total
from wattline.llm.corpus import find_all

type Test = Callable[[Column], Column]


class EntityType(NamedTuple):
    """A PII type whose `pattern` runs only on texts that match the cheap `gate` prefilter.

    A type with a `check` validator needs no votes: a value is PII if and only if it passes.
    """

    name: str
    gate: str
    pattern: str
    check: Test | None = None


class Labeler(NamedTuple):
    """A labeling function for candidates of the entity types listed in `kinds`.

    Votes `if_true` or `if_false` depending on `test`: 1 is positive, -1 negative and 0 abstains.
    """

    name: str
    kinds: str
    test: Test
    if_true: int = 1
    if_false: int = 0


def _extract_digits(value: Column) -> Column:
    return find_all(value, "[0-9]")


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        checksum = total(F.transform(F.reverse(digits), luhn_term))
        return F.size(digits).between(13, 19) & (checksum % 10 == 0)

    return bind_value(_extract_digits(value), is_valid)


def _has_iban_checksum(span: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(span["value"], "^(.{4})(.*)", "$2$1")
    return F.aggregate(find_all(rotated, "[A-Z0-9]"), F.lit(0), update_remainder) == 1


_NAME_PREFIXES = "Ask|Call|Contact|Dear|Dr|From|Hello|Hi|Mr|Mrs|Ms|Prof|Thanks|The|To"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_SECRET_NAMES = "pass(?:word|wd|phrase)|pwd|token|secret|(?:api)?key"

# End a value at a nested secret assignment (e.g. in a URL), so the secret gets its own candidate.
_SECRET_VALUE_CHAR = rf"""(?:(?!(?i:(?<![a-z])(?:{_SECRET_NAMES}))[=:]\S)[^\s"',;])"""

ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    EntityType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    EntityType("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    EntityType(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.size(_extract_digits(value)).between(9, 15),
    ),
    EntityType(
        "local_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\w-])",
    ),
    EntityType("national_id", "[0-9]", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    EntityType(
        "iban", "[0-9]", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
    ),
    EntityType(
        "birth_date", "[0-9]", r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"
    ),
    EntityType(
        "address", "[0-9]", rf"(?<![\w.,-])\d{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}\b"
    ),
    EntityType(
        "secret",
        "[0-9]|A[KS]IA",
        r"(?<![\w/+-])(?=A[KS]IA[A-Z\d]{16}\b|[A-Za-z_/+-]*+\d)[\w/+-]{16,}+",
    ),
    EntityType(
        "credential", "[=:]", rf"""(?<=[=:] ?["']?){_SECRET_VALUE_CHAR}{{6,}}+"""
    ),
    EntityType(
        "name",
        "",
        rf"(?<!\p{{L}})(?!(?:{_NAME_PREFIXES}) ){_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,2}}\b",
    ),
)

# Gazetteers: common given and family names, and keywords for streets, locations and organisations.
_GIVEN_NAMES = """
    ahmed alice amina andrea angela anna antonio barbara carlos carmen charles chloe claire daniel
    david elizabeth emily emma fatima francesca george giovanni hans helen hiroshi ivan jacques
    james jane javier jean jennifer jessica john jorge jose josé joseph juan julia karen klaus
    laura linda lucas lucia luis margaret maria maría marie mark mary matthew michael miguel
    mohammed olga oliver olivia omar pablo patricia paul pedro peter pierre priya rahul richard
    robert sarah sofia sophie stefan susan thomas ursula william wolfgang yuki
"""
_FAMILY_NAMES = """
    anderson bauer becker bernard brown chen clark davis doe dubois dupont durand fernandez
    fischer garcia garcía gomez gonzalez harris hernandez ivanov jackson johnson jones khan kim
    kumar laurent lee lewis lopez martin martinez meyer miller moore moreau müller nguyen patel
    perez robinson rodriguez rossi sanchez sato schmidt schneider silva singh smith suzuki taylor
    thompson wagner walker wang weber williams wilson zhang
"""
_STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
_LOCATION_AND_ORG_WORDS = """
    airport bank bay bridge city college company corporation county foundation hospital hotel inc
    institute island lake license ltd museum park river saint san santa school station street
    university
"""


def _matches_pattern(pattern: str) -> Test:
    return lambda span: span["value"].rlike(pattern)


def _in_gazetteer(gazetteer: str) -> Test:
    entries = F.split(F.lit(" ".join(gazetteer.split())), " ")
    return lambda span: F.arrays_overlap(F.split(F.lower(span["value"]), " "), entries)


def _preceded_by(cues: str, gap: str = r"\W{1,4}(?:\w+\W{1,3}){0,2}") -> Test:
    return lambda span: span["before"].rlike(rf"(?i)(?<![a-z])(?:{cues}){gap}\z")


def build_labelers() -> tuple[Labeler, ...]:
    """Build the labelers, which use a span's format, gazetteers and the preceding context."""
    key_prefix = r"^(?:A[KS]IA[A-Z\d]{16}$|gh[pousr]_|[sr]k[-_]|xox[abp]-|AIza|eyJ)"
    mixed_alphanumeric = r"^(?:\D*+\d++[A-Za-z]){3}"
    word_like = r"^(?:[A-Z]?[a-z]*+\d*+(?:[_/+-]++|$))++$"
    placeholder = r"(?i)^(?:\*++|x++|[<\[{$%].*|changeme|example|redacted)$"
    is_secret_assignment = _preceded_by(_SECRET_NAMES, r"""["']? ?[=:] ?["']?""")
    contact_cues = "call|phone|tel|mobile|fax|contact|mail|email|reach"
    account_cues = "ssn|social security|iban|account|card|passport"
    technical_cues = (
        "version|order|invoice|serial|isbn|sku|part|commit|checksum|hash|sha\\d*|md5"
    )
    title_cues = "mr|mrs|ms|dr|prof|dear|name is|signed|regards|sincerely"
    numeric_types = "ip card local_phone national_id iban secret"
    return (
        Labeler(
            "area code",
            "local_phone",
            _matches_pattern(r"^\(?[2-9]\d\d\W+[2-9]"),
            1,
            -1,
        ),
        Labeler(
            "id ranges",
            "national_id",
            _matches_pattern(r"^(?:000|666|9)|-00-|-0000"),
            -1,
            1,
        ),
        Labeler("iban checksum", "iban", _has_iban_checksum, 1, -1),
        Labeler("key prefix", "secret credential", _matches_pattern(key_prefix)),
        Labeler("scrambled", "secret credential", _matches_pattern(mixed_alphanumeric)),
        Labeler("wordy", "secret", _matches_pattern(word_like), -1),
        Labeler("placeholder", "credential", _matches_pattern(placeholder), -1),
        Labeler(
            "doubled word",
            "name address",
            _matches_pattern(r"(?:^| )(\S+) \1(?: |$)"),
            -1,
        ),
        Labeler("given name", "name", _in_gazetteer(_GIVEN_NAMES), 1, -1),
        Labeler("family name", "name", _in_gazetteer(_FAMILY_NAMES)),
        Labeler("place or firm", "name", _in_gazetteer(_LOCATION_AND_ORG_WORDS), -1),
        Labeler("street word", "address", _in_gazetteer(_STREET_WORDS), 1, -1),
        Labeler("assigned secret", "secret", is_secret_assignment),
        Labeler("assigned credential", "credential", is_secret_assignment, 1, -1),
        Labeler(
            "birth context",
            "birth_date",
            _preceded_by("born|birth|birthday|dob"),
            1,
            -1,
        ),
        Labeler(
            "home context", "address", _preceded_by("lives|living|address|ship|deliver")
        ),
        Labeler(
            "contact context", "email phone local_phone", _preceded_by(contact_cues)
        ),
        Labeler("account context", "card national_id iban", _preceded_by(account_cues)),
        Labeler("technical context", numeric_types, _preceded_by(technical_cues), -1),
        Labeler("title", "name", _preceded_by(title_cues, r"\W{1,3}")),
    )


# Features that no labeler votes on; the final classifier learns their weights per entity type.
SPAN_FEATURES: tuple[Test, ...] = (
    _matches_pattern(r"^.{20}"),
    _matches_pattern(r"\d"),
    _matches_pattern(r"\p{Ll}\p{Lu}"),
    _matches_pattern(r"(.)\1\1"),
    lambda span: span["before"].rlike(r"(?:^|[.!?] |\n)\z"),
    lambda span: span["after"].rlike(r"""^["'.,;)]"""),
)
