"""Detect PII mentions in text with regular expressions, and parse each mention into entities."""

from functools import reduce
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego Francisco George Hans Jacques
        James Javier John José Joseph Juan Klaus Luis Manuel Matthew Michael Mohammed Nicolas Paul Peter Pierre
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Country codes by international bank account number (IBAN) length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NUMBER_END = r"(?!\.?\d)"
# Group names by initial, so an uppercase letter is only matched against the names that start with it.
_LISTED_NAME = "|".join(
    f"{initial}(?:{'|'.join(name[1:] for name in names)})"
    for initial, names in groupby(
        sorted(chain(*GIVEN_NAMES.values())), key=lambda name: name[0]
    )
)
_GIVEN_NAME = rf"(?=\p{{Lu}})(?:{_LISTED_NAME}){_WORD_END}"
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Madame|Monsieur|Sra?|Señora?)\.? "
_INITIALS_AND_PARTICLES = (
    r"(?:\p{Lu}\. ){0,2}(?:(?:bin|da|de[lnr]?|di|dos|l[ae]|van|von) ){0,2}"
)
_SURNAME_PREFIX = rf"{_INITIALS_AND_PARTICLES}(?!{_GIVEN_NAME}|{_TITLE})"
_SURNAME_STEM = r"\p{Lu}\p{M}?(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}-]{0,40}?"
# These suffixes indicate gender, so they are preserved and only the stem is replaced.
_SURNAME_ENDING = (
    r"(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?)?(?![\p{L}\p{N}\p{M}]|-\p{Lu})"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CARD = r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?"
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
)
_WEB_TOKEN = r"[\w-]{8,512}+\.[\w-]{8,}+\.[\w-]{8,}+"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = r"\p{L}{0,64}?(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)"
_SECRET_CONTEXT = rf"""(?=[\p{{L}}_-]{{1,80}}+["' ]{{0,4}}+[=:]){_SECRET_NAME}["']? {{0,3}}[=:] {{0,3}}["']?|Bearer """
# A number may directly follow a word, as in scripts without spaces or where text was removed; 'v' marks a version.
_LEADING_WORD = (None, r"(?![vV]\d)\p{L}*+")
_SURNAME = [("surname", _SURNAME_STEM), (None, _SURNAME_ENDING)]

# Each mention format is a sequence of (entity kind, pattern). Parts whose kind is None are left unchanged.
# Every match must also match a prefilter pattern below, since texts that fail the prefilter are not searched.
MENTION_FORMATS = (
    [
        ("mailbox", r"[\p{L}\p{N}][\p{L}\p{N}\p{M}._%+-]{0,63}+"),
        (None, "@"),
        ("domain", r"[\p{L}\p{N}][\p{L}\p{N}\p{M}.-]{0,250}"),
        (None, r"\.\p{L}[\p{L}\p{M}]{1,23}"),
    ],
    [(None, "eyJ"), ("secret", _WEB_TOKEN)],
    [
        (None, _SECRET_CONTEXT),
        ("secret", rf"(?!eyJ{_WEB_TOKEN})(?=[A-Za-z_+/-]{{0,64}}+\d)[\w+/-]{{8,}}+"),
    ],
    [
        (None, "AKIA|gh[pousr]_|sk-|xox[abp]-"),
        ("secret", r"(?=[A-Za-z_-]{0,64}+\d|[A-Z]{16})[\w-]{16,}+"),
    ],
    [_LEADING_WORD, ("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}")],
    [
        (
            "ipv6",
            rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}){_WORD_END}",
        )
    ],
    [("mac", rf"[0-9A-Fa-f]{{2}}(?::[0-9A-Fa-f]{{2}}){{5}}{_WORD_END}")],
    [("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN}){_WORD_END}")],
    [_LEADING_WORD, ("card", rf"(?<!\d\.)(?:{_CARD}){_NUMBER_END}")],
    [_LEADING_WORD, ("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}")],
    [
        _LEADING_WORD,
        (None, r"(?:\+1[ .-]?)?"),
        ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    ],
    [
        _LEADING_WORD,
        (None, _COUNTRY_CODE),
        ("phone", rf"\d(?:[ .-]?\d){{6,11}}{_NUMBER_END}"),
    ],
    [
        ("given_name", _GIVEN_NAME),
        (None, " "),
        ("given_name", _GIVEN_NAME),
        (None, f" {_INITIALS_AND_PARTICLES}"),
        *_SURNAME,
    ],
    [("given_name", _GIVEN_NAME), (None, f" {_SURNAME_PREFIX}"), *_SURNAME],
    [("given_name", _GIVEN_NAME)],
    # After a title, an unlisted given name is treated as a surname.
    [
        (None, _TITLE + _SURNAME_PREFIX),
        *_SURNAME,
        (None, f" {_SURNAME_PREFIX}"),
        *_SURNAME,
    ],
    [(None, _TITLE + _SURNAME_PREFIX), *_SURNAME],
)

_ANY_FORMAT = "|".join(
    "".join(f"(?:{pattern})" for _, pattern in mention_format)
    for mention_format in MENTION_FORMATS
)
# No format starts with a lowercase word followed by another word, so most positions are rejected early.
_NO_PLAIN_WORD = r"(?<![a-z])(?!\s|\p{Ll}++[.,]?\s\p{L})"
ANY_MENTION = f"{_NO_PLAIN_WORD}{_WORD_START}(?:{_ANY_FORMAT})"

# Patterns that each type of mention must contain. Every match starts with a character in _PREFILTER_START.
_PREFILTER_START = r"[\p{Lu}0123456789@:=_+-]"
_PREFILTER_PATTERNS = {
    "mail address": r"@[\p{L}\p{N}][\p{L}\p{N}\p{M}.-]{0,250}\.\p{L}",
    "secret with a prefix": r"[JA_-](?<=eyJ|AKIA|gh[pousr]_|sk-|xox[abp]-)[\w-]{8}",
    "secret with a label": r"""(?:[=:] {0,3}["']?|Bearer )(?=[A-Za-z_+/-]{0,64}+\d)[\w+/-]{8}""",
    "ipv4": r"\d(?:\.\d{1,3}){3}",
    "ipv6 or mac": rf":{_HEXTET}:(?:{_HEXTET})?:",
    "iban": r"\d(?<=[A-Z]{2}\d)\d(?: ?[A-Z\d]){11}",
    "card": r"\d(?:[ -]?\d){14}",
    "ssn or phone": r"\d{3}(?:-\d\d)?[ .-]\d{4}",
    "phone with a country code": r"\+\d(?:[ .-]?\d){7}",
    "given name": _GIVEN_NAME,
    "name after a title": _TITLE,
}
# Matching the first character and then using a lookbehind skips plain text faster than a leading lookahead.
_COMBINED_PREFILTER = (
    f"{_PREFILTER_START}(?<=(?={'|'.join(_PREFILTER_PATTERNS.values())}).)"
)


def may_contain_mention(text: Column) -> Column:
    """Apply a fast prefilter that allows false positives but no false negatives. Return false for null text."""
    return text.rlike(_COMBINED_PREFILTER).eqNullSafe(True)


def mention_pattern(surnames: Column) -> Column:
    """Build a regex that matches ``ANY_MENTION`` or a standalone surname from the ``surnames`` array."""
    extended_pattern = F.concat(
        F.lit(f"{ANY_MENTION}|{_WORD_START}(?:"),
        F.array_join(surnames, "|"),
        F.lit(f"){_WORD_END}"),
    )
    return F.when(F.size(surnames) > 0, extended_pattern).otherwise(F.lit(ANY_MENTION))


def mention_parts(mention: Column) -> Column:
    """Parse a mention into an array of (``kind``, ``text``). If no format matches, treat it as a standalone surname."""

    def add_format_branch(
        fallback: Column, mention_format: list[tuple[str | None, str]]
    ) -> Column:
        regex = "^" + "".join(f"({pattern})" for _, pattern in mention_format) + r"\z"
        parts = [
            _mention_part(kind, F.regexp_extract(mention, regex, group))
            for group, (kind, _) in enumerate(mention_format, 1)
        ]
        return F.when(mention.rlike(regex), F.array(*parts)).otherwise(fallback)

    return reduce(
        add_format_branch,
        reversed([*MENTION_FORMATS, _SURNAME]),
        F.array(_mention_part("surname", mention)),
    )


def extract_surnames(mentions: Column) -> Column:
    """Return the distinct surnames in an array of mentions, joining each stem with the suffix part that follows it."""

    def get_surnames(parts: Column) -> Column:
        with_suffix = F.transform(
            parts,
            lambda part, index: F.concat(part["text"], F.get(parts, index + 1)["text"]),
        )
        return F.filter(
            with_suffix, lambda _, index: F.get(parts, index)["kind"] == "surname"
        )

    return F.array_distinct(
        F.flatten(F.transform(F.transform(mentions, mention_parts), get_surnames))
    )


def normalize_entity_value(kind: Column, text: Column) -> Column:
    """Return an entity's canonical value: strip separators from numbers, keep secrets as is, and lowercase the rest."""
    return (
        F.when(is_numeric_kind(kind), F.regexp_replace(text, r"[^A-Z\d]", ""))
        .when(kind == "secret", text)
        .when(F.isnotnull(kind), F.lower(text))
    )


def is_numeric_kind(kind: Column) -> Column:
    return kind.isin("card", "iban", "phone", "ssn")


def _mention_part(kind: str | None, text: Column) -> Column:
    return F.struct(F.lit(kind).cast("string").alias("kind"), text.alias("text"))
