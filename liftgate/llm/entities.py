"""PII entity types, with a detection pattern and a surrogate generator for each.

Patterns are Java regular expressions and generators are Spark SQL. The SQL reads these columns:

- ``mention``: the entity as it appears in the text.
- ``identity``: the normalized value shared by all mentions of the same entity.
- ``gender``: 1 or -1 if titles mark the identity as a female or male given name, else 0.
- ``seed``: the keyed random seed for one attempt at generating a surrogate for an identity.
- ``slack``: how far that attempt may exceed the original format as unused values run out.
- ``surrogate``: the replacement value chosen for the identity.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from liftgate.functions.sql import array, text
from liftgate.llm.names import GENDERS, NAME_STYLES, PARTICLES, NameStyle

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

# Each character is replaced with a random one from the first alphabet that contains it.
_LETTERS = (
    string.ascii_lowercase,
    "абвгдежзиклмнопрстуфхцчшщыэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_TEXT_ALPHABETS = (string.digits, *_LETTERS, *map(str.upper, _LETTERS))
_CODE_ALPHABETS = ("abcdef", "ABCDEF", *_TEXT_ALPHABETS)

# Other letters stay within their code point range, given by its first and last letter: Greek,
# Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Thai, Georgian, kana, Han and Hangul.
_LETTER_RUNS = "άώ аџ աֆ את ءغ في अह กฮ აჰ ぁゖ ァヺ 一龥 가힣".split()

# Supported date formats. Each zero-padded format comes before its unpadded variant.
_DATE_FORMATS = (
    *"yyyy-MM-dd MM/dd/yyyy M/d/yyyy dd/MM/yyyy d/M/yyyy dd.MM.yyyy d.M.yyyy".split(),
    *("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy"),
)

# Street types that follow the name, precede it, or attach to it as a suffix.
_STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Terrace Way"
)
_STREET_PREFIXES = "Avenida Calle Via avenue boulevard rue"
_STREET_SUFFIXES = "allee gasse platz strasse straße weg"


class EntityType(NamedTuple):
    """A PII entity type. ``pattern`` applies only where the ``context`` lookaround matches."""

    name: str
    pattern: str
    surrogate: str
    identity: str = "mention"
    spelling: str = "surrogate"
    context: str = ""


def any_of(words: str) -> str:
    """Build a regex that matches any of the words. A ``_`` in a word matches a space."""
    return f"(?:{'|'.join(words.split()).replace('_', ' ')})"


def _preceded_by(keywords: str) -> str:
    """Build a lookbehind for any of the keywords followed by a few non-digit characters."""
    return rf"(?<=(?iu:{WORD_START}{any_of(keywords)}){WORD_END}[^\d\n]{{1,16}})"


def _random_int(upper_bound: object, salt: object) -> str:
    """Build SQL for a seeded random integer in ``[0, upper_bound)``."""
    return f"int(pmod(xxhash64(seed, {salt}), {upper_bound}))"


def _random_choice(words: str, salt: object) -> str:
    return f"{array(map(text, words.split()))}[{_random_int(len(words.split()), salt)}]"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _scramble(value: str, alphabets: tuple[str, ...] = _TEXT_ALPHABETS) -> str:
    """Build SQL that randomizes letters and digits, preserving script and case."""

    def random_char(alphabet: str) -> str:
        return f"substr({text(alphabet)}, 1 + {_random_int(len(alphabet), 'place, symbol')}, 1)"

    cases = " ".join(
        f"WHEN contains({text(a)}, symbol) THEN {random_char(a)}" for a in alphabets
    )
    ranges = array(
        array(str(ord(letter)) for letter in bounds) for bounds in _LETTER_RUNS
    )
    matching_ranges = (
        f"filter({ranges}, run -> ascii(symbol) >= run[0] AND ascii(symbol) <= run[1])"
    )
    code_point = f"run[0] + {_random_int('run[1] - run[0] + 1', 'place, symbol')}"
    candidates = f"transform({matching_ranges}, run -> decode(unhex(lpad(hex({code_point}), 4, '0')), 'UTF-16BE'))"
    letter = f"coalesce(get({candidates}, 0), {random_char(string.ascii_lowercase)})"
    fallback_case = rf"WHEN symbol RLIKE r'\p{{L}}' THEN {letter}"
    replacement = f"CASE {cases} {fallback_case} ELSE symbol END"
    return f"array_join(transform(split({value}, ''), (symbol, place) -> {replacement}), '')"


def _pad_with_zeros(value: str) -> str:
    return f"{value} || repeat('0', slack)"


def _luhn_sum(digits: str) -> str:
    value = "IF(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
    values = f"transform(reverse(split({digits}, '')), (digit, place) -> int({value}))"
    return f"aggregate({values}, 0, (total, value) -> total + value)"


def _card_surrogate() -> str:
    """Build SQL for a card number with the original's network digit and Luhn check result."""
    body = f"left(identity, 1) || {_scramble(_pad_with_zeros('substr(identity, 3)'))}"
    body_sum = _luhn_sum("body || '0'")
    return _let("body", body, f"body || pmod({_luhn_sum('identity')} - {body_sum}, 10)")


def _iban_surrogate() -> str:
    """Build SQL for an IBAN with the same country code and valid check digits."""
    mod97_step = "(rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    chars = "split(account || left(identity, 2) || '00', '')"
    check_digits = f"lpad(string(98 - aggregate({chars}, 0, (rest, symbol) -> {mod97_step})), 2, '0')"
    account = _scramble(_pad_with_zeros("substr(identity, 5)"))
    return _let("account", account, f"left(identity, 2) || {check_digits} || account")


def _ipv4_surrogate() -> str:
    """Build SQL for an IPv4 address with the same octet widths.

    Nonzero ``slack`` allows any width, and ``slack`` above 4 also appends a port.
    """
    width = "IF(slack = 0, length(octet), 0)"
    octet = f"array(1, 1, 10, 100)[{width}] + {_random_int(f'array(223, 9, 90, 124)[{width}]', 'place')}"
    octets = f"transform(split(identity, '[.]'), (octet, place) -> string({octet}))"
    return f"array_join({octets}, '.') || IF(slack > 4, ':' || {_random_int(65536, 4)}, '')"


def _email_surrogate() -> str:
    """Build SQL for an email address with the same format and top-level domain."""
    local_part = _pad_with_zeros("substring_index(identity, '@', 1)")
    domain = "regexp_extract(identity, '@.*[.]', 0)"
    return f"{_scramble(f'{local_part} || {domain}')} || substring_index(identity, '.', -1)"


def _synthetic_name(style: NameStyle, endings: str) -> str:
    """Build SQL for a synthetic name made of ``2 + slack`` syllables and an ending."""
    syllables = f"transform(sequence(0, 1 + slack), place -> {_random_choice(style.syllables, 'place')})"
    return f"initcap(array_join({syllables}, '')) || {_random_choice(endings, -1)}"


def _person_surrogate() -> str:
    """Build SQL for a name with the same script and gender.

    Known given names map to known given names while unused ones remain.
    """
    known_cases = []
    title_cases = []
    surname_cases = []
    for name, style in NAME_STYLES.items():
        script, gender = name.split("_")
        synthetic = _synthetic_name(style, style.given_endings)
        is_known = f"identity IN ({', '.join(map(text, style.given.split()))})"
        has_title = rf"gender = {GENDERS[gender]} AND identity RLIKE r'^\p{{Is{script.title()}}}'"
        is_surname = f"identity RLIKE {text(style.surnames)}"
        known_cases.append(
            f"WHEN {is_known} THEN IF(slack = 0, {_random_choice(style.given, 0)}, {synthetic})"
        )
        title_cases.append(f"WHEN {has_title} THEN {synthetic}")
        surname_cases.append(
            f"WHEN {is_surname} THEN {_synthetic_name(style, style.surname_endings)}"
        )
    cases = known_cases + title_cases + surname_cases
    return f"CASE {' '.join(cases)} END"


def _address_surrogate() -> str:
    """Build SQL for a synthetic address with the same house number width and street type."""
    is_preserved = f"part RLIKE {text(rf'^(?:\p{{Ll}}|{any_of(f"{_STREET_WORDS} {_STREET_PREFIXES}")}$)')}"
    number = f"(1 + {_random_int(9, 'part')}) || {_scramble('substr(part, 2)')}"
    syllable = _random_choice(NAME_STYLES["latin_male"].syllables, "place, part")
    name = f"initcap(array_join(transform(sequence(0, 2 + slack), place -> {syllable}), ''))"
    suffix = f"regexp_extract(part, {text(f'{any_of(_STREET_SUFFIXES)}?,?$')}, 0)"
    replacement = f"IF({is_preserved}, part, IF(part RLIKE '^[0-9]', {number}, {name} || {suffix}))"
    return f"array_join(transform(split(identity, ' '), part -> {replacement}), ' ')"


def _parse_date(format: str) -> str:
    return f"try_to_date(mention, {text(format)})"


def _birth_date_surrogate() -> str:
    """Build SQL that shifts a date by up to a year, which roughly preserves age.

    The maximum shift doubles with each increment of ``slack``.
    """
    max_shift = "shiftleft(366, slack)"
    base_date = "coalesce(try_to_date(identity), DATE '1980-01-01')"
    return f"string(date_add({base_date}, {_random_int(f'2 * {max_shift}', 0)} - {max_shift}))"


_ALPHANUMERICS_SQL = "regexp_replace(mention, '[^0-9A-Z]', '')"

# Substitute the surrogate's characters for the identity's, keeping the mention's separators.
_PRESERVE_LAYOUT_SQL = f"""aggregate(
    split(mention, ''),
    array('', left({_ALPHANUMERICS_SQL}, length({_ALPHANUMERICS_SQL}) - length(identity)) || surrogate),
    (parts, symbol) -> IF(
        symbol RLIKE '[0-9A-Z]',
        array(parts[0] || left(parts[1], 1), substr(parts[1], 2)),
        array(parts[0] || symbol, parts[1])),
    parts -> parts[0] || parts[1])"""
_PRESERVE_CASE_SQL = (
    "IF(mention = upper(mention) AND mention != identity, upper(surrogate), surrogate)"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_API_KEY_PREFIX = "AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-"
_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_DATE = (
    r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"
    r"|[A-S][a-y]{2,8} \d\d?, \d{4}|\d\d? [A-S][a-y]{2,8} \d{4}"
)

NAME_WORD = rf"{_CAPITALIZED}|\p{{Lu}}{{2,30}}+"

PERSON = EntityType(
    "person", NAME_WORD, _person_surrogate(), "initcap(mention)", _PRESERVE_CASE_SQL
)

# Normalize to the last nine digits, which are the same with or without a country code.
_PHONE = EntityType(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}",
    _scramble(_pad_with_zeros("identity")),
    f"right({_ALPHANUMERICS_SQL}, 9)",
    _PRESERVE_LAYOUT_SQL,
)

# If several entity types match, the first takes precedence.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _email_surrogate(),
        "lower(mention)",
        _PRESERVE_CASE_SQL,
    ),
    EntityType(
        "card",
        r"(?!(?:(?:19|20)\d\d\D){3})\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
        _card_surrogate(),
        _ALPHANUMERICS_SQL,
        _PRESERVE_LAYOUT_SQL,
        context=r"(?<!\d[.,])",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        _iban_surrogate(),
        _ALPHANUMERICS_SQL,
        _PRESERVE_LAYOUT_SQL,
    ),
    EntityType(
        "national_id", r"\d{3}-\d\d-\d{4}", _scramble(_pad_with_zeros("identity"))
    ),
    EntityType(
        "ipv4",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        _ipv4_surrogate(),
        context=r"(?<!\d\.)",
    ),
    EntityType(
        "hex_address",
        rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}"
        rf"|(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}",
        _scramble(_pad_with_zeros("identity"), _CODE_ALPHABETS),
        "lower(mention)",
        _PRESERVE_CASE_SQL,
    ),
    _PHONE,
    _PHONE._replace(
        pattern=r"\d{3,4} ?\d{3} ?\d{4}",
        context=r"(?=\d{3})"
        + _preceded_by("call cell contact fax mobile phone reach tel telephone"),
    ),
    EntityType(
        "birth_date",
        _DATE,
        _birth_date_surrogate(),
        f"coalesce(string(coalesce({', '.join(map(_parse_date, _DATE_FORMATS))})), mention)",
        "date_format(surrogate, CASE {} ELSE 'yyyy-MM-dd' END)".format(
            " ".join(
                f"WHEN {_parse_date(f)} IS NOT NULL THEN {text(f)}"
                for f in _DATE_FORMATS
            )
        ),
        context=f"(?={_DATE})"
        + _preceded_by("birth birthday born dob geboren nacida nacido née"),
    ),
    EntityType(
        "address",
        rf"\d{{1,5}} (?:{_CAPITALIZED} ){{1,3}}{any_of(_STREET_WORDS)}"
        rf"|\d{{1,4}},? {any_of(_STREET_PREFIXES)} (?:{any_of(PARTICLES)} ){{0,2}}{_CAPITALIZED}"
        rf"|(?=\p{{Lu}})(?:{any_of(_STREET_PREFIXES)}(?: {_CAPITALIZED}){{1,3}},?"
        rf"|\p{{L}}{{3,30}}+(?= \d)(?<={any_of(_STREET_SUFFIXES)})) \d{{1,4}}",
        _address_surrogate(),
    ),
    EntityType(
        "api_key",
        rf"(?:{_API_KEY_PREFIX})(?=[\w-]{{0,40}}[\dA-Z])[\w-]{{16,}}+",
        f"regexp_extract(identity, '^(?:{_API_KEY_PREFIX})', 0) || "
        + _scramble(
            _pad_with_zeros(f"regexp_replace(identity, '^(?:{_API_KEY_PREFIX})', '')")
        ),
    ),
    # The value of a key such as "password", if it is quoted, follows "=" or contains a digit.
    EntityType(
        "secret",
        r"""[^\s"'&,;<>]{6,}+""",
        _scramble(_pad_with_zeros("identity"), _CODE_ALPHABETS),
        context=r"""(?<=[=:"']|[=:] )"""
        r"""(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key|_key)["']? ?[=:] ?["']?)"""
        r"""(?=\S{0,40}[\p{L}\d])(?:(?<=[="'])|(?=\S{0,40}\d))""",
    ),
)
