"""Definitions of the PII kinds: candidate patterns, validators, gazetteers and context cues.

The patterns use possessive quantifiers and lookbehinds so that Java's regex engine matches them in
linear time and without recursion, even on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from cabledger.llm.expressions import let

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """Alice Ana Andreas Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Catherine
Charles Claire Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Helen
Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Miguel
Monika Nathalie Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine
Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""

# Capitalized words that name licenses, organizations and places rather than people.
INSTITUTION_WORDS = """Airport Avenue Bank College Commons Company Foundation Hospital Inc Institute
Library License Ltd Museum Park Press Prize Public Road School Software Street University"""

# Context words indicating that the following number or code is a technical identifier, not PII.
TECHNICAL_CUES = """build checksum commit digest doi hash invoice isbn md5 model order part release
revision serial sha sha1 sha256 sku ticket tracking uuid version"""

_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_PHONE_CUES = "call cell fax handy mobile móvil phone tel tél telefon teléfono telephone téléphone"
_MAIL_DOMAINS = r"(?i)\b(?:com|de|edu|es|fr|gov|net|org|uk)$"


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words as a whole word."""
    return rf"(?<![\p{{L}}0-9])(?:{'|'.join(words.split())})(?![\p{{L}}0-9])"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``trigger`` is a prefilter: only texts matching it are searched for ``pattern``. A kind with a
    ``check`` is validated: matches that pass are always PII, and the rest are dropped. Other kinds
    are left to the classifier. ``strict`` matches well-formed values, ``known`` is the gazetteer,
    and ``cues`` are context words that typically precede a match.
    """

    name: str
    pattern: str
    known: str
    cues: str
    strict: str | None = None
    trigger: str | None = "[0-9]"
    check: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), apply_luhn_weight)
        checksum = aggregate(weighted_digits, lit(0), lambda acc, value: acc + value)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(match), passes_luhn)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        check=lambda match: lit(True),
        strict=r"\.[A-Za-z]{2,}$",
        known=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_is_ipv4_address,
        strict=r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        known=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",  # private networks
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_is_card_number,
        strict=r"^[0-9]{4}([ -]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?$",
        known="^(?:3[47]|4|5[1-5]|6011|65)",  # prefixes of the major card networks
        cues="amex card carte credit karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=lambda match: length(_extract_digits(match)).between(9, 15),
        strict=r"^\+[1-9][0-9 .-]*+(?:\([0-9]++\)[0-9 .-]++)?$",
        known=r"^\+(?:1|3[1-49]|4[1349]|5[2457]|61|8[16]|91)",  # common country codes
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++"
        r"(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[\w-]++)++",
        trigger=r"[(\[][aA][tT]",
        known=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}+(?![ .-]?[0-9])",
        strict=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        known=r"^0(?:1[5-7][0-9]|7[0-9]{3})[ /-][0-9]{6,8}$",  # German and British mobile prefixes
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}"
        r"|[0-9]{8}[A-Z]|[A-Z]{1,2}[0-9]{6,8}[A-D]?)(?![\w-])",
        strict="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
        known="^[A-CEGHJ-PR-TW-Z]{2}[0-9]{6}[A-D]$",  # UK National Insurance number format
        cues="ausweis dni insurance passeport passport pasaporte security ssn",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        strict="(?:[0-9] ?){10}",
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",  # country codes
        cues="account bank compte cuenta iban konto",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        known="^(?:AIza|AKIA|gh[ops]_|glpat-|sk[_-]|xox[bp]-)",  # well-known API key prefixes
        cues="apikey bearer key passwd password secret token",
    ),
    PiiKind(
        "street_address",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        known=any_word_pattern("Ave Avenue Blvd Boulevard Drive Lane Rd Road Street")
        + "$",
        cues="address lives living resides",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})(?<!\b(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms))"
        r"(?: \p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+)++",
        trigger=None,
        known=any_word_pattern(GIVEN_NAMES) + " ",
        cues="dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed",
    ),
)

VALIDATED_KINDS = tuple(kind.name for kind in PII_KINDS if kind.check)
