"""PII entity types, with the detection pattern, normalization and surrogate generation for each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalake.llm.expressions import let

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Jessica Julia Katrin
        Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """
        Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph Juan Jürgen
        Klaus Luis Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora".split()
# Gender-specific family name suffixes.
GENDERED_ENDINGS = (
    "ова ева ина ская ов ев ин ский ου ος ης ας ska ski ová dóttir sson".split()
)
# Consonants and vowels used to generate surrogates, by script.
LETTERS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгджзклмнпрстфхчш", "аеиоуя"),
    "Greek": ("βγδζθκλμνξπρτφχ", "αεηιοω"),
}

_DIGITS = "0123456789"
_CASED = r"\p{Lu}\p{Ll}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# The first lookbehind is implied by the second, but is a much cheaper pre-check.
_AFTER_SECRET_NAME = r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)"""
WORD_START = rf"(?<![{_CASED}\d])"
WORD_END = rf"(?![{_CASED}\d])"

_HEXTET = rf"\p{{XDigit}}{{1,4}}+{WORD_END}"
_HEXTETS = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}}+)?+"
_COMPRESSED_IPV6 = (
    # Avoid matching source code: scoped names (Face::add) have no digit, and slices ([1::2]) are next to a bracket.
    r"(?=[\p{XDigit}:]{0,38}\d)(?!(?<=\[)\d{0,3}::\d{0,3}+(?![\p{XDigit}:])|\d{0,3}::-?\d{0,3}\])"
    rf"(?!(?::{{0,2}}{_HEXTET}){{8}}){_HEXTETS}::{_HEXTETS}"
    # A dotted-quad suffix, as in ::ffff:192.0.2.1, is matched as an IPv4 address instead.
    r"(?!(?:\.\d{1,3}){3})"
)
_NATIONAL_PHONE = (
    # Exclude decimal fractions, parts of longer identifiers, dates and ZIP+4 codes.
    r"(?=\(?0)(?<!\d[.-]|(?:19|20)\d\d/)"
    r"(?!\d\d[ ./-]\d\d?[ ./-](?:19|20)\d\d(?!\d)|\d\d[./-]\d\d[./-]\d\d |\d{5}-\d{4}(?!\d))"
    r"(?:0[1-9](?:[ .-]\d\d){4}|0[1-9](?:(?: ?[/-] ?|[ .])?\d){7,11}|\(0[1-9]\d{0,4}\)(?:[ .-]?\d){5,9}"
    r"|00[1-9](?:[ .()-]{0,2}\d){7,14})"
)


@dataclass(frozen=True)
class Kind:
    """A PII entity type. ``identify`` normalizes all mentions of an entity to the same canonical value.

    ``invent`` generates a surrogate for that value from a secret seed. Its last argument is positive when the format
    has too many collisions, and sets how far it may be widened. ``render`` formats a surrogate to match a mention.
    """

    pattern: str
    invent: Callable[[Column, Column, int], Column]
    identify: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _pick_char(alphabet: Column, seed: Column, index: Column) -> Column:
    hash_value = F.xxhash64(seed, index)
    return let(
        alphabet,
        lambda letters: F.substring(
            letters, F.pmod(hash_value, F.length(letters)) + 1, 1
        ),
    )


def _script_letters(text: Column, is_vowel: Column) -> Column:
    """Return the vowels or consonants for the script of ``text``, defaulting to Latin."""
    by_script = {
        name: F.when(is_vowel, vowels).otherwise(consonants)
        for name, (consonants, vowels) in LETTERS.items()
    }
    script_cases = [
        F.when(text.rlike(rf"\p{{Is{script}}}"), letters)
        for script, letters in by_script.items()
    ]
    return F.coalesce(*script_cases, by_script["Latin"])


def _randomize_chars(
    text: Column, seed: Column, stretch: int, keep: Column | int = 0
) -> Column:
    """Randomize letters and digits after the first ``keep`` characters, preserving character class, case and script."""
    vowels = F.lit("".join(vowels for _, vowels in LETTERS.values()))

    def randomize(is_hex: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            lower = F.lower(char)
            letters = F.when(is_hex, "abcdef").otherwise(
                _script_letters(char, vowels.contains(lower))
            )
            replacement = _pick_char(
                F.when(F.lit(_DIGITS).contains(char), _DIGITS).otherwise(letters),
                seed,
                index,
            )
            is_preserved = (index < keep) | ~char.rlike(r"[\p{L}\d]")
            return F.when(is_preserved, char).otherwise(
                let(replacement, lambda new_char: _match_case(char, new_char))
            )

        return _map_chars(F.concat(text, F.lit("0" * stretch)), replace_char)

    return let(text.rlike(r"^[\p{XDigit}:-]{16,}$"), randomize)


def _match_case(model: Column, text: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(text)).otherwise(text)


def _copy_case(mention: Column, surrogate: Column) -> Column:
    case_matched = F.array_join(
        F.zip_with(F.split(mention, ""), F.split(surrogate, ""), _match_case), ""
    )
    return F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        case_matched
    )


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, r"^\+1|\P{Alnum}", "")


def _copy_separators(mention: Column, surrogate: Column) -> Column:
    """Replace the characters that ``_strip_separators`` keeps with those of ``surrogate``, and append any remainder."""

    def replace_char(char: Column, index: Column) -> Column:
        count_before, count_after = (
            F.length(_strip_separators(F.left(mention, index + offset)))
            for offset in (0, 1)
        )
        return F.when(
            count_after > count_before, F.substring(surrogate, count_after, 1)
        ).otherwise(char)

    return F.concat(
        _map_chars(mention, replace_char),
        F.substr(surrogate, F.length(_strip_separators(mention)) + 1),
    )


def _fake_email(address: Column, seed: Column, stretch: int) -> Column:
    tld = F.substring_index(address, ".", -1)
    prefix = F.concat(
        F.lit("x" * stretch), F.left(address, F.length(address) - F.length(tld))
    )
    return F.concat(_randomize_chars(prefix, seed, 0), tld)


def _fake_ipv4(address: Column, seed: Column, stretch: int) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        digit_count = F.lit(0) if stretch else F.length(octet)
        min_value = F.lit([0, 1, 10, 100])[digit_count]
        range_size = F.lit([256, 9, 90, 155])[digit_count]
        return (min_value + F.pmod(F.xxhash64(seed, index), range_size)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _split_hextets(address: Column) -> Column:
    """Split an IPv6 address into eight hextets, using empty strings for those omitted by ``::``."""
    colons = F.repeat(F.lit(":"), 9 - F.regexp_count(address, F.lit(":")))
    return F.split(F.replace(address, F.lit("::"), colons), ":")


def _normalize_ipv6(mention: Column) -> Column:
    """Expand an IPv6 address to eight lowercase hextets without leading zeros."""
    hextets = F.transform(
        _split_hextets(mention), lambda hextet: F.conv(F.lpad(hextet, 4, "0"), 16, 16)
    )
    return F.lower(F.array_join(hextets, ":"))


def _fake_ipv6(address: Column, seed: Column, stretch: int) -> Column:
    """Generate an IPv6 address, preserving zero hextets and hextet lengths so that it supports the same notations."""

    def replace_char(char: Column, index: Column) -> Column:
        is_hextet_start = (
            F.substring(F.concat(F.lit(":"), address), index + 1, 1) == ":"
        )
        alphabet = (
            F.when(char >= "a", "abcdef")
            .when(is_hextet_start, _DIGITS[1:])
            .otherwise(_DIGITS)
        )
        is_preserved = (char == ":") | (is_hextet_start & (char == "0"))
        return F.when(is_preserved, char).otherwise(_pick_char(alphabet, seed, index))

    if stretch:
        address = F.lit(":".join(["1000"] * 8))
    return _map_chars(address, replace_char)


def _copy_ipv6_format(mention: Column, surrogate: Column) -> Column:
    """Apply the padding, case and zero compression of ``mention`` to ``surrogate`` where possible."""

    def format_hextet(original: Column, replacement: Column) -> Column:
        padded = F.lpad(
            replacement, F.greatest(F.length(original), F.length(replacement)), "0"
        )
        return F.when((original == "") & (replacement == "0"), "").otherwise(padded)

    hextets = F.zip_with(
        _split_hextets(mention), F.split(surrogate, ":"), format_hextet
    )
    compressed = F.regexp_replace(F.array_join(hextets, ":"), "^:+|:+$|:{3,}", "::")
    return let(compressed, lambda address: _copy_case(mention, address))


def _fake_card(number: Column, seed: Column, stretch: int) -> Column:
    """Generate a card number with the original leading network digit and a valid Luhn check digit."""

    def with_check_digit(body: Column) -> Column:
        doubled = _map_chars(
            F.reverse(body),
            lambda digit, index: (digit.cast("int") * (2 - index % 2)).cast("string"),
        )
        total = F.aggregate(
            F.split(doubled, ""), F.lit(0), lambda acc, digit: acc + digit.cast("int")
        )
        return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))

    return let(
        _randomize_chars(F.left(number, F.length(number) - 1), seed, stretch, keep=1),
        with_check_digit,
    )


def _fake_iban(number: Column, seed: Column, stretch: int) -> Column:
    """Generate an IBAN with the original country code and valid check digits."""
    country = F.left(number, F.lit(2))

    def with_check_digits(account: Column) -> Column:
        digits = _map_chars(
            F.concat(account, country, F.lit("00")),
            lambda char, _: F.conv(char, 36, 10),
        )
        remainder = F.aggregate(
            F.split(digits, ""),
            F.lit(0),
            lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(
        _randomize_chars(F.substr(number, F.lit(5)), seed, stretch), with_check_digits
    )


def _fake_phone(digits: Column, seed: Column, stretch: int) -> Column:
    """Generate a phone number with the original dialing prefix.

    International numbers keep their first two digits, which identify the country or region, and any preceding 00.
    National numbers keep the leading 0 and the next digit.
    """
    prefix_length = (
        F.when(digits.startswith("00"), 4)
        .when(digits.startswith("0") | (F.length(digits) > 10), 2)
        .otherwise(0)
    )
    return _randomize_chars(digits, seed, stretch, keep=prefix_length)


def _fake_family_name(name: Column, seed: Column, stretch: int) -> Column:
    """Generate a pronounceable family name with the original length, script and gendered suffix."""
    suffix = F.regexp_extract(name, f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$", 0)
    indices = F.sequence(F.length(name) - F.length(suffix) + stretch, F.lit(1))
    letters = F.transform(
        indices,
        lambda index: _pick_char(_script_letters(name, index % 2 == 0), seed, index),
    )
    return F.concat(F.initcap(F.array_join(letters, "")), suffix)


# Order matters: a mention gets the first kind whose pattern fully matches it.
# Secrets are recognized only by the preceding text.
ENTITY_KINDS = {
    "email": Kind(
        rf"[{_CASED}\d][{_CASED}\d._%+-]{{0,63}}+@(?:[{_CASED}\d-]{{1,63}}+\.){{1,8}}[{_CASED}]{{2,24}}",
        _fake_email,
        F.lower,
        _copy_case,
    ),
    "ipv4": Kind(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _fake_ipv4),
    "ipv6": Kind(
        rf"(?=\p{{XDigit}}{{0,4}}+:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|{_COMPRESSED_IPV6})",
        _fake_ipv6,
        _normalize_ipv6,
        _copy_ipv6_format,
    ),
    "card": Kind(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _fake_card,
        _strip_separators,
        _copy_separators,
    ),
    "iban": Kind(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        _fake_iban,
        _strip_separators,
        _copy_separators,
    ),
    "national_id": Kind(r"\d{3}-\d\d-\d{4}", _randomize_chars),
    "phone": Kind(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}|"
        + _NATIONAL_PHONE,
        _fake_phone,
        _strip_separators,
        _copy_separators,
    ),
    "access_key": Kind(
        r"A[KS]IA[A-Z\d]{16}|gh[opsu]_\p{Alnum}{36}",
        lambda key, seed, stretch: _randomize_chars(key, seed, stretch, keep=4),
    ),
    "secret": Kind(_AFTER_SECRET_NAME + r"""[^\s"']{5,}\p{Alnum}""", _randomize_chars),
    # Names are detected per document, so this pattern intentionally never matches.
    "family_name": Kind("(?!)", _fake_family_name),
}
