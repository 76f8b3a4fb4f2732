"""Column expressions that generate format-preserving surrogate values using a secret key."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import let

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    "[0-9]": string.digits,
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnpqrstvwxz",
    r"\p{IsLatin}": "àáäçèéíñóöúü",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسشصعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安国山林海天",
    r"\p{IsHangul}": "김이박최정민서준지현우영수진호",
    r"[\p{IsHiragana}\p{IsKatakana}]": "あいうえおかきくさしたなはまやらわ",
    r"[\p{L}\p{N}]": string.ascii_lowercase,
}
_HEXADECIMAL = {"[0-9]": string.digits, "[a-f]": "abcdef"}

# Used to generate names in each script: (consonants, vowels, feminine suffix, masculine suffix).
_PHONEMES_BY_SCRIPT = {
    "Cyrillic": ("бвдзклмнрст", "аеиоу", "на", "н"),
    "Greek": ("βδκλμνπρτ", "αειο", "να", "νος"),
    "Latin": ("bdfgklmnprstv", "aeiou", "na", "n"),
}
# Surname suffixes that indicate gender.
_SURNAME_SUFFIX = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?|sk[ia]|ov[aá]?|dóttir)\z"
)
TOKEN_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[baprs]-)"

# Common Chinese surnames, and common given-name characters for each gender.
HAN_SURNAMES = "王李张刘陈杨赵吴徐孙胡朱郭罗郑梁谢宋唐韩冯邓曹彭萧蔡潘袁董蒋"
HAN_FEMININE = "芳娜敏静丽艳娟霞秀英玲婷燕梅兰桂慧莉萍红"
HAN_MASCULINE = "伟强磊军勇杰涛明超刚辉鹏华飞斌浩宇俊峰建"
# Common Arabic given names.
ARABIC_FEMININE = ("فاطمة", "عائشة", "مريم", "زينب", "خديجة", "ليلى", "سارة")
ARABIC_MASCULINE = (
    "محمد",
    "أحمد",
    "علي",
    "حسن",
    "حسين",
    "خالد",
    "يوسف",
    "إبراهيم",
    "عبدالله",
)

# Street types in English, French, Spanish and German, and the particles linking them to a name.
STREET_AFTER_NAME = "(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive)"
STREET_AFTER_NUMBER = "(?:[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Ii]mpasse)"
STREET_PREFIX = "(?:Calle|Avenida|Paseo|Plaza)"
STREET_SUFFIX = "(?:straße|strasse|gasse|allee|weg)"
STREET_PARTICLE = "(?:de la|del|des|de|du)"
_STREET_WORDS = "|".join(
    [STREET_AFTER_NAME, STREET_AFTER_NUMBER, STREET_PREFIX, STREET_PARTICLE]
)
_STREET_KEYWORD_PATTERN = (
    rf"(?i)(?:(?<!\p{{L}})(?:{_STREET_WORDS})|{STREET_SUFFIX})(?!\p{{L}})"
)

# First attempts at which IPv4 octets may change width and values may grow longer, respectively.
_LOOSE_FROM, _LONGER_FROM = 9, 25


@dataclass(frozen=True)
class KeyedRandom:
    """Pseudorandom seed generator that is reproducible only with ``key`` and varies by ``attempt``."""

    key: str
    attempt: Column

    def steady_seed(self, text: Column) -> Column:
        """Return an attempt-independent seed: the HMAC-SHA-256 of ``text`` under the hashed key."""
        key_block = hashlib.sha256(self.key.encode()).digest().ljust(64, b"\0")
        message = text.cast("binary")
        for pad in (0x36, 0x5C):
            padded_key = F.lit(bytes(byte ^ pad for byte in key_block))
            message = F.unhex(F.sha2(F.concat(padded_key, message), 256))
        return message

    def seed(self, text: Column) -> Column:
        """Return the seed for ``text`` in the current attempt."""
        return self.steady_seed(F.concat_ws(":", self.attempt, text))

    def padding(self) -> Column:
        """Return extra digits to lengthen a value whose format has no unused surrogates left."""
        return F.repeat(
            F.lit("0"), F.ceil((self.attempt - _LONGER_FROM + 1) / 4).cast("int")
        )


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first case whose condition is true."""
    return F.coalesce(*(F.when(condition, value) for condition, value in cases))


def characters(text: Column) -> Column:
    """Split ``text`` into an array of code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate ``segments``, following each with the corresponding element of ``insertions``."""
    return F.array_join(
        F.zip_with(
            segments, insertions, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def cased_like(model: Column, text: Column) -> Column:
    """Convert ``text`` to uppercase if ``model`` contains an uppercase letter."""
    return F.when(model != F.lower(model), F.upper(text)).otherwise(text)


def _random_char(alphabet: Column, *seeds: Column) -> Column:
    return F.substring(
        alphabet, F.pmod(F.xxhash64(*seeds), F.length(alphabet)).cast("int") + 1, 1
    )


def _randomize_chars(
    text: Column, seed: Column, alphabets: Mapping[str, str] = _ALPHABETS
) -> Column:
    """Replace every letter and digit with a random one of the same class, script and case."""

    def replace_char(bound_seed: Column, character: Column, index: Column) -> Column:
        lowercase = F.lower(character)
        alphabet = first_match(
            (lowercase.rlike(pattern), chars) for pattern, chars in alphabets.items()
        )
        replacement = let(
            alphabet,
            lambda chars: cased_like(character, _random_char(chars, bound_seed, index)),
        )
        return F.coalesce(replacement, character)

    def replace_all_chars(bound_seed: Column) -> Column:
        return F.transform(
            characters(text),
            lambda character, index: replace_char(bound_seed, character, index),
        )

    return F.array_join(let(seed, replace_all_chars), "")


def digits(value: Column, dice: KeyedRandom) -> Column:
    """Generate a digit string of the same length, with a leading zero only if ``value`` has one."""
    leading = _random_char(
        F.when(value.startswith("0"), "0").otherwise("2345678"), dice.seed(value)
    )
    rest = F.concat(F.substr(value, F.lit(2)), dice.padding())
    return F.concat(leading, _randomize_chars(rest, dice.seed(value), _HEXADECIMAL))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(characters(F.reverse(number)), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(number: Column) -> Column:
    """Return whether ``number`` ends in a valid Luhn check digit."""
    return _luhn_sum(number) % 10 == 0


def card_number(value: Column, dice: KeyedRandom) -> Column:
    """Generate a card number with the same first digit and Luhn validity as the original."""
    middle = F.concat(F.substr(value, F.lit(3)), dice.padding())
    body = F.concat(
        F.left(value, F.lit(1)),
        _randomize_chars(middle, dice.seed(value), _HEXADECIMAL),
    )

    def append_check_digit(payload: Column) -> Column:
        checksum_diff = _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0")))
        return F.concat(payload, F.pmod(checksum_diff, F.lit(10)).cast("string"))

    return let(body, append_check_digit)


def iban(value: Column, dice: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = F.left(value, F.lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(account: Column) -> Column:
        rearranged = characters(F.concat(account, country, F.lit("00")))
        check_digits = 98 - F.aggregate(rearranged, F.lit(0), update_mod97)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    account = F.concat(F.substr(value, F.lit(5)), dice.padding())
    return let(_randomize_chars(account, dice.seed(value)), build_iban)


def email(value: Column, dice: KeyedRandom) -> Column:
    """Generate an email address with the same format and TLD. Domains are mapped consistently."""
    local_part, domain, tld = (
        F.regexp_extract(value, r"(.*)(@.*)(\..*)", n) for n in (1, 2, 3)
    )
    return F.concat(
        _randomize_chars(F.concat(local_part, dice.padding()), dice.seed(value)),
        _randomize_chars(domain, dice.steady_seed(domain)),
        tld,
    )


def ipv4(value: Column, dice: KeyedRandom) -> Column:
    """Generate a valid IPv4 address with the same number of digits in each octet."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        allow_any_width = dice.attempt >= _LOOSE_FROM
        width = F.length(octet)
        low = (
            F.when(allow_any_width | (width == 1), 1)
            .when(width == 2, 10)
            .otherwise(100)
        )
        high = (
            F.when(allow_any_width | (width == 3), 255)
            .when(width == 2, 100)
            .otherwise(10)
        )
        return (low + F.pmod(F.xxhash64(dice.seed(value), index), high - low)).cast(
            "string"
        )

    address = F.array_join(F.transform(F.split(value, r"\."), randomize_octet), ".")
    return F.concat(
        address, _randomize_chars(dice.padding(), dice.seed(value), _HEXADECIMAL)
    )


def ipv6(value: Column, dice: KeyedRandom) -> Column:
    """Generate an IPv6 address with the same first digit and group layout."""
    rest = F.concat(F.substr(value, F.lit(2)), dice.padding())
    return F.concat(
        F.left(value, F.lit(1)), _randomize_chars(rest, dice.seed(value), _HEXADECIMAL)
    )


def secret(value: Column, dice: KeyedRandom) -> Column:
    """Generate a token with the same issuer prefix and character classes. Hex tokens stay hex."""
    prefix = F.regexp_extract(value, rf"\A{TOKEN_PREFIX}", 0)
    body = F.concat(F.substr(value, F.length(prefix) + 1), dice.padding())
    random_hex = _randomize_chars(body, dice.seed(value), _HEXADECIMAL)
    replacement = F.when(body.rlike(r"\A\p{XDigit}+\z"), random_hex)
    return F.concat(
        prefix, replacement.otherwise(_randomize_chars(body, dice.seed(value)))
    )


def street_address(value: Column, dice: KeyedRandom) -> Column:
    """Generate a new house number and street name, preserving the street type."""
    padded = F.regexp_replace(value, F.lit(r"(?<=\d)(?!\d)"), dice.padding())
    randomized = _randomize_chars(
        F.regexp_replace(padded, _STREET_KEYWORD_PATTERN, "#"), dice.seed(value)
    )
    template = F.regexp_replace(randomized, r"(?<!\d)0", "1")
    return interleave(
        F.split(template, "#"),
        F.regexp_extract_all(value, F.lit(_STREET_KEYWORD_PATTERN), 0),
    )


def birth_date(value: Column, dice: KeyedRandom) -> Column:
    """Map a ``yyyy-mm-dd`` date to the next one in a keyed cyclic permutation of its year's days.

    Keeping the year approximately preserves age. Days 1-12, which could be parsed as months, form a
    separate cycle, as do invalid days past the end of their month.
    """
    year, month, day = (F.split(value, "-")[part].cast("int") for part in range(3))
    original_index = 31 * (month - 1) + day - 1

    def to_month_and_day(index: Column) -> tuple[Column, Column]:
        return F.floor(index / 31).cast("int") + 1, index % 31 + 1

    def classify_day(index: Column) -> Column:
        candidate_month, candidate_day = to_month_and_day(index)
        last_day = F.dayofmonth(
            F.last_day(F.make_date(year, candidate_month, F.lit(1)))
        )
        return (
            F.when(candidate_day <= 12, "early")
            .when(candidate_day <= last_day, "late")
            .otherwise("lacking")
        )

    def find_next_index(seed: Column) -> Column:
        def build_sort_key(index: Column) -> Column:
            day_hash = F.xxhash64(seed, index)
            return F.struct(
                day_hash <= F.xxhash64(seed, original_index),
                day_hash,
                index.alias("number"),
            )

        day_indices = F.sequence(F.lit(0), F.lit(12 * 31 - 1))
        cycle = F.filter(
            day_indices,
            lambda index: classify_day(index) == classify_day(original_index),
        )
        return F.array_min(F.transform(cycle, build_sort_key))["number"]

    next_index = let(dice.steady_seed(year.cast("string")), find_next_index)
    return let(
        next_index,
        lambda index: F.format_string("%d-%02d-%02d", year, *to_month_and_day(index)),
    )


def _get_phonemes(name: Column) -> Column:
    cases = (
        (name.rlike(rf"\p{{Is{key}}}"), F.lit(list(phonemes)))
        for key, phonemes in _PHONEMES_BY_SCRIPT.items()
    )
    return F.coalesce(first_match(cases), F.lit(list(_PHONEMES_BY_SCRIPT["Latin"])))


def _generate_stem(stem: Column, dice: KeyedRandom, closed: bool) -> Column:
    """Generate a stem of alternating consonants and vowels with the same script and similar length."""
    syllable_count = F.greatest(F.floor((F.length(stem) - 1) / 2), F.lit(2)) + F.floor(
        dice.attempt / 4
    )
    indices = F.sequence(
        F.lit(0), (2 * syllable_count - (0 if closed else 1)).cast("int")
    )

    def generate_letters(phonemes: Column, seed: Column) -> Column:
        return F.transform(
            indices, lambda index: _random_char(phonemes[index % 2], seed, index)
        )

    letters = let(
        _get_phonemes(stem),
        lambda phonemes: let(
            dice.seed(stem), lambda seed: generate_letters(phonemes, seed)
        ),
    )
    return F.array_join(letters, "")


def given_name(value: Column, dice: KeyedRandom, feminine: bool) -> Column:
    """Generate a given name in the same script, with a gendered suffix."""
    return F.concat(
        _generate_stem(value, dice, closed=False),
        _get_phonemes(value)[2 if feminine else 3],
    )


def surname(value: Column, dice: KeyedRandom) -> Column:
    """Generate a surname, preserving any gendered suffix so variants of a name still match."""
    stem = F.regexp_replace(value, _SURNAME_SUFFIX, "")
    return F.concat(
        _generate_stem(stem, dice, closed=True),
        F.regexp_extract(value, _SURNAME_SUFFIX, 0),
    )


def _name_part_seed(part: Column, value: Column, dice: KeyedRandom) -> Column:
    """Return a seed shared by all names with ``part``, or a per-name seed after repeated collisions."""
    return F.when(dice.attempt < _LOOSE_FROM, dice.steady_seed(part)).otherwise(
        dice.seed(value)
    )


def han_name(value: Column, dice: KeyedRandom) -> Column:
    """Generate a Chinese name of the same length and gender. Surnames are mapped consistently."""
    family_part = F.left(value, F.lit(1))
    other_surnames = F.replace(F.lit(HAN_SURNAMES), family_part)
    alphabets = {f"[{HAN_FEMININE}]": HAN_FEMININE, "小": "小晓子", ".": HAN_MASCULINE}
    given_part = F.concat(F.substr(value, F.lit(2)), dice.padding())
    return F.concat(
        _random_char(other_surnames, _name_part_seed(family_part, value, dice)),
        _randomize_chars(given_part, dice.seed(value), alphabets),
    )


def arabic_name(value: Column, dice: KeyedRandom) -> Column:
    """Generate an Arabic name word by word, preserving articles, patronymic particles and gender."""

    def replace_word(word: Column) -> Column:
        stem = _randomize_chars(
            F.regexp_replace(word, r"\Aال|ة\z", ""), _name_part_seed(word, value, dice)
        )
        suffix = F.when(word.endswith("ة") | word.isin(*ARABIC_FEMININE), "ة")
        replacement = F.concat_ws("", F.regexp_extract(word, r"\Aال", 0), stem, suffix)
        return F.when(word.isin("بن", "بنت"), word).otherwise(replacement)

    padded = F.concat(value, F.translate(dice.padding(), "0", "م"))
    return F.array_join(F.transform(F.split(padded, " "), replace_word), " ")
