"""PII entity kinds and their detection, normalisation, surrogate generation and formatting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import evaluate_once
from metrogauge.llm import lookalikes
from metrogauge.llm.lookalikes import (
    ARABIC_FEMININE,
    ARABIC_MASCULINE,
    HAN_FEMININE,
    HAN_MASCULINE,
    HAN_SURNAMES,
    STREET_AFTER_NAME,
    STREET_AFTER_NUMBER,
    STREET_SUFFIX,
    STREET_PREFIX,
    STREET_PARTICLE,
    TOKEN_PREFIX,
    KeyedRandom,
    cased_like,
    characters,
    first_match,
    interleave,
)
from metrogauge.llm.names import NAME_WORD, NameDetector

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++"

# Chinese and Japanese have no spaces between words, so their characters may adjoin a mention.
_WORD_CHAR = r"[\p{L}\p{N}&&[^\u3040-\u30FF\u4E00-\u9FFF]]"
_WORD_END = rf"(?!{_WORD_CHAR}(?<={_WORD_CHAR}.))"
# Run the cheap checks first. Only an assigned secret can start with an all-lowercase word.
_MENTION_START = (
    rf"""(?<![a-z])(?! )(?<!{_WORD_CHAR})(?:(?!\p{{Ll}}++[ ,\n])|(?<=[=:"']|[=:] ))"""
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_PASSWORD = "pass(?:word|wd|phrase)"
_SECRET_NAME = rf"""(?i:{_PASSWORD}|secret|token|api[_-]?key)["']? ?"""
# Any value after one of these prefixes is treated as a secret, regardless of its format.
_SECRET_CONTEXT = rf"""(?:{_SECRET_NAME}(?:= ?|[=:] ?["'])|(?i:{_PASSWORD}) ?: ?)"""
_ASSIGNED_SECRET = (
    rf"""(?<=[=:"']|[=:] )(?:(?<={_SECRET_CONTEXT})"""
    r"""(?:(?<=")(?:[^"\\\n]++|\\.)++|(?<=')[^'\n]++|(?<!["'])[^\s"'=]\S*+)"""
    rf"""|(?<={_SECRET_NAME}: ?)(?=[^\s\d]*+\d)[^\s"']\S{{7,}}+)"""
)
_PRIVATE_KEY = (
    r"(?<=-)(?<=PRIVATE KEY-----)(?<=BEGIN [A-Z ]{11,21}-----)"
    r"(?:(?:[^-]++|-(?!----))++(?=-----END)|(?:\s++[\w+/=]{16,}+)++)"
)
_HAN_NAME = (
    rf"[{HAN_SURNAMES}](?:\p{{IsHan}}{{0,2}}?(?=先生|女士|小姐|教授|博士)"
    rf"|小?[{HAN_FEMININE}{HAN_MASCULINE}]++|(?<=(?:我叫|名叫|姓名[:：]).)\p{{IsHan}}{{1,2}})"
)
_ARABIC_GIVEN = (
    "(?:" + "|".join([*ARABIC_FEMININE, *ARABIC_MASCULINE]) + rf"){_WORD_END}"
)
_ARABIC_NAME_CONTINUATION = (
    rf"(?: (?:{_ARABIC_GIVEN}|(?:(?:بن|بنت|عبد) |ال)\p{{IsArabic}}++))"
)
_ARABIC_NAME = (
    rf"(?=[\u0621-\u064A])(?:{_ARABIC_GIVEN}{_ARABIC_NAME_CONTINUATION}++"
    rf"|(?<=(?:السيد|الدكتور)ة? )\p{{IsArabic}}++{_ARABIC_NAME_CONTINUATION}*+)"
)
_COUNTRY_CODE = r"\A(?:\+[17]|1(?=\D*(?:\d\D*){10}\z)|\+\d{2,3}(?!\d)|\+\d\d)"

_NOT_A_YEAR = r"(?!(?<=\b(?i:in|by|since|until|the) )(?:19|20)\d\d )"
_STREET_NAME = rf"(?:{STREET_PARTICLE} )?{_NAME}(?:[ -]{_NAME}){{0,2}}"
_STREET_ADDRESS = (
    rf"(?=[1-9]){_NOT_A_YEAR}\d{{1,5}}+[A-Za-z]?"
    rf"(?: {_STREET_NAME} {STREET_AFTER_NAME}|,? {STREET_AFTER_NUMBER} {_STREET_NAME})"
    rf"|(?=\p{{Lu}})(?:{STREET_PREFIX} {_STREET_NAME},?|{_NAME}(?<={STREET_SUFFIX}))"
    r" [1-9]\d{0,2}+[a-z]?(?![.-]\d| \d{3}[ .-]\d)"
)
_BIRTH_DATE_CONTEXT = r"(?=\d)(?<=\b(?iu:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[oa] el):? )"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_MONTH_FIRST = f"{_MONTH}/{_DAY}/{_YEAR}"


def _strip_formatting(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _match_format(mention: Column, surrogate: Column) -> Column:
    return interleave(F.split(mention, "[0-9A-Z]"), characters(surrogate))


def _strip_country_code(number: Column) -> Column:
    return F.regexp_replace(number, _COUNTRY_CODE, "")


def _match_phone_format(mention: Column, surrogate: Column) -> Column:
    country_code = F.regexp_extract(mention, _COUNTRY_CODE, 0)
    return F.concat(
        country_code, _match_format(_strip_country_code(mention), surrogate)
    )


def _date_field_order(mention: Column) -> Column:
    """Return the field order of a date string, where 0 is the year, 1 the month and 2 the day."""
    return (
        F.when(mention.contains("-"), F.lit([0, 1, 2]))
        .when(mention.rlike(rf"\A{_MONTH_FIRST}"), F.lit([1, 2, 0]))
        .otherwise(F.lit([2, 1, 0]))
    )


def _to_iso_date(mention: Column) -> Column:
    parts = F.map_from_arrays(_date_field_order(mention), F.split(mention, r"\D"))
    return F.concat_ws(
        "-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")
    )


def _match_date_format(mention: Column, surrogate: Column) -> Column:
    parts = F.transform(
        _date_field_order(mention), lambda index: F.split(surrogate, "-")[index]
    )
    formatted = F.replace(
        F.array_join(parts, "-"), F.lit("-"), F.regexp_extract(mention, r"\D", 0)
    )
    unpadded = F.regexp_replace(formatted, r"\b0", "")
    return F.when(mention.rlike(r"\b\d\b"), unpadded).otherwise(formatted)


def _match_case(mention: Column, surrogate: Column) -> Column:
    return F.array_join(
        F.zip_with(characters(mention), characters(surrogate), cased_like), ""
    )


def _match_name_case(mention: Column, surrogate: Column) -> Column:
    capitalised = F.concat(
        F.upper(F.left(surrogate, F.lit(1))), F.substr(surrogate, F.lit(2))
    )
    return F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        capitalised
    )


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII entity.

    Attributes:
        pattern: Regex for a mention. None for capitalised names, which ``NameDetector`` finds.
        invent: Generates a surrogate for a value.
        identify: Normalises a mention to the canonical value shared by all its spellings.
        render: Formats a surrogate to match the original mention.
        cue: A lookbehind for the context that must precede a mention.
        shape: Regex for a mention in isolation, used when ``pattern`` depends on context.
        permutes: Whether ``invent`` is a permutation of the values, so surrogates cannot collide.
            Useful when a large corpus contains every possible value of the kind.
    """

    pattern: str | None
    invent: Callable[[Column, KeyedRandom], Column]
    identify: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate
    cue: str = ""
    shape: str | None = None
    permutes: bool = False


ENTITY_KINDS = {
    "secret": EntityKind(
        rf"(?=[Agsx]){TOKEN_PREFIX}[\w-]{{16,}}+|{_ASSIGNED_SECRET}|{_PRIVATE_KEY}",
        lookalikes.secret,
    ),
    "email": EntityKind(
        rf"{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+@"
        rf"(?:[{_WORD_CHAR}-]{{1,63}}+\.){{1,8}}[{_WORD_CHAR}&&\p{{L}}]{{2,24}}",
        lookalikes.email,
        F.lower,
        _match_case,
    ),
    "ipv4": EntityKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", lookalikes.ipv4
    ),
    "ipv6": EntityKind(
        rf"[23]\p{{XDigit}}{{3}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{1,5}}:{_IPV6_GROUP}{{1,5}})",
        lookalikes.ipv6,
        F.lower,
        _match_case,
    ),
    "card": EntityKind(
        r"\d(?<!\d\.\d)\d{3}(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lookalikes.card_number,
        _strip_formatting,
        _match_format,
    ),
    "social_security": EntityKind(
        r"\d{3}-\d{2}-\d{4}", lookalikes.digits, _strip_formatting, _match_format
    ),
    "phone": EntityKind(
        r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){8,14}(?!\.\d)"
        r"|(?<!\d[ .,])0[1-9](?:\d{0,3}[ /-]\d{3,4}[ -]?\d{3,4}|(?:[ .]\d\d){4}))",
        lookalikes.digits,
        lambda mention: _strip_formatting(_strip_country_code(mention)),
        _match_phone_format,
    ),
    "iban": EntityKind(
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?[A-Z0-9]{0,2}\d)?",
        lookalikes.iban,
        _strip_formatting,
        _match_format,
    ),
    "street_address": EntityKind(
        _STREET_ADDRESS, lookalikes.street_address, F.lower, _match_case
    ),
    "birth_date": EntityKind(
        rf"{_YEAR}-{_MONTH}-{_DAY}|{_MONTH_FIRST}|{_DAY}(?:/{_MONTH}/|\.{_MONTH}\.){_YEAR}",
        lookalikes.birth_date,
        _to_iso_date,
        _match_date_format,
        cue=_BIRTH_DATE_CONTEXT,
        permutes=True,
    ),
    "han_name": EntityKind(_HAN_NAME, lookalikes.han_name, shape=r"\p{IsHan}+"),
    "arabic_name": EntityKind(
        _ARABIC_NAME, lookalikes.arabic_name, shape=r"[\p{IsArabic} ]+"
    ),
    "feminine_name": EntityKind(
        None, partial(lookalikes.given_name, feminine=True), F.lower, _match_name_case
    ),
    "masculine_name": EntityKind(
        None, partial(lookalikes.given_name, feminine=False), F.lower, _match_name_case
    ),
    "surname": EntityKind(None, lookalikes.surname, F.lower, _match_name_case),
}
_STRUCTURED_ENTITY_PATTERN = "|".join(
    f"{kind.cue}(?:{kind.pattern})" for kind in ENTITY_KINDS.values() if kind.pattern
)


def dispatch_by_kind(
    kind_name: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Build a CASE expression that applies ``build_expr`` for the kind named by ``kind_name``."""
    return first_match(
        (kind_name == name, build_expr(kind)) for name, kind in ENTITY_KINDS.items()
    )


def may_contain_entity(text: Column, detector: NameDetector) -> Column:
    """Check whether a text contains a structured entity or a candidate name. False for null."""
    return text.isNotNull() & text.rlike(
        f"{_MENTION_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{detector.run_pattern()}){_WORD_END}"
    )


def split_at_mentions(text: Column) -> dict[str, Column]:
    """Extract structured entities and capitalised words, plus the ``gaps`` of text around them."""
    pattern = f"{_MENTION_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{NAME_WORD}){_WORD_END}"
    return {
        "found": F.regexp_extract_all(text, F.lit(pattern), 0),
        "gaps": F.split(text, pattern),
    }


def classify_mentions(split_df: DataFrame, detector: NameDetector) -> DataFrame:
    """Return one row per mention, with its position (``place``), ``kind`` and ``value``.

    Capitalised words get their context (``setting``) instead of a kind. Mentions recognisable only
    from context are classified as secrets. Unformatted card numbers that fail the Luhn check are
    dropped as false positives.
    """
    arrays = {
        "mention": F.col("found"),
        "previous": F.expr("concat(array(string(null)), found)"),
        "following": F.expr("slice(found, 2, size(found))"),
        "gap_before": F.col("gaps"),
        "gap_after": F.expr("slice(gaps, 2, size(gaps))"),
    }
    df = (
        split_df.select(
            "number", *(column.alias(name) for name, column in arrays.items())
        )
        .select("number", F.posexplode(F.arrays_zip(*arrays)).alias("place", "around"))
        .select("number", "place", "around.*")
        .filter("mention is not null")
    )
    mention = F.col("mention")
    left_context = F.right(F.concat_ws("", "previous", "gap_before"), F.lit(24))
    kind_cases = (
        (mention.rlike(rf"\A(?:{kind.shape or kind.pattern})\z"), name)
        for name, kind in ENTITY_KINDS.items()
        if kind.pattern
    )
    kind_name = (
        F.when(
            left_context.rlike(rf"""(?<=[=:"' ])\z(?<={_SECRET_CONTEXT})"""), "secret"
        )
        .when(mention.rlike(rf"\A{NAME_WORD}\z"), None)
        .otherwise(F.coalesce(first_match(kind_cases), F.lit("secret")))
    )
    value = dispatch_by_kind(F.col("kind"), lambda kind: kind.identify(mention))
    is_bare_card = (F.col("kind") == "card") & mention.rlike(r"\A\d+\z")
    df = df.withColumn("kind", evaluate_once(kind_name))
    return df.filter(
        F.when(is_bare_card, lookalikes.passes_luhn(mention)).otherwise(True)
    ).select(
        *("number", "place", "mention", "kind"),
        F.when(F.isnull("kind"), F.lower(mention)).otherwise(value).alias("value"),
        F.when(F.isnull("kind"), detector.setting()).alias("setting"),
    )
