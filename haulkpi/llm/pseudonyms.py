"""Format-preserving pseudonymization of PII, implemented as Spark SQL expressions.

A value that passes validation for its PII type is encoded as an array of mixed-radix digits. A
keyed Feistel network encrypts the array, and the result is rendered in the original format with
recomputed check digits. Each pseudonym is therefore a valid value of the same type, equal values
get equal pseudonyms across documents regardless of punctuation, and distinct values never collide.
See Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving encryption" (2009).
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from haulkpi.llm.columns import eval_once, with_struct_fields
from haulkpi.operators.relational import first_match

FEISTEL_STEPS = 10

# A tweakable permutation over mixed-radix digit arrays: (digits, radices, tweak) -> digits.
Permutation = Callable[[Column, Column, Column], Column]

# Maximum length of a formatted card number, and length of one digit group plus its separator.
_CARD_CHARS, _GROUP_CHARS = 19, 5

# Dates are permuted within the years 1900 to 2099, which span 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# Supported date formats, in order of precedence.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)

# Inclusive character ranges (first, last) within which an email's local part is permuted.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ", "ая", "АЯ", "一龥")

_HEX = "[0-9A-Fa-f]"

_RESULT_SCHEMA = (
    StructType().add("text", StringType()).add("replaced", ArrayType(StringType()))
)


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``pseudonym`` returns null for a match that fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def feistel(key: str, digits: Column, radices: Column, tweak: Column) -> Column:
    """Apply a keyed permutation over the set of digit arrays with the given radices.

    The digits at even and odd positions form the two halves. Rounds alternate between them,
    shifting one half by a keyed hash of the other, so every round is invertible.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        other_half = F.array_join(
            F.filter(state, lambda _, idx: idx % 2 != round_num % 2), ","
        )

        def shift_digit(digit: Column, idx: Column) -> Column:
            digest = F.sha2(
                F.concat_ws("|", F.lit(key), round_num, idx, other_half, tweak), 256
            )
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            return F.when(
                idx % 2 == round_num % 2, (digit + shift) % radices[idx]
            ).otherwise(digit)

        return F.transform(state, shift_digit)

    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_STEPS))
    return F.aggregate(rounds, digits.cast("array<bigint>"), apply_round)


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the first digit (the card network)."""

    def build_pseudonym(digits: Column) -> Column:
        network = F.slice(digits, 1, 1)
        account = F.slice(digits, 2, F.size(digits) - 2)
        new_digits = eval_once(
            F.concat(network, _permute_digits(account, permute, digits[0])),
            lambda body: F.array_append(
                body, (10 - _luhn_checksum(F.array_append(body, 0))) % 10
            ),
        )
        return F.when(_luhn_checksum(digits) == 0, _replace_digits(value, new_digits))

    return eval_once(_extract_digits(value), build_pseudonym)


def _pseudonymize_card_sequence(value: Column, permute: Permutation) -> Column:
    """Pseudonymize cards in a run of four-digit groups, using a sliding window of four groups."""
    last_start = F.greatest(F.length(value) - _CARD_CHARS + 1, F.lit(1))

    def make_state(text: Column, end_pos: Column) -> Column:
        return F.struct(text.alias("text"), end_pos.alias("done"))

    def process_window(acc: Column, start: Column) -> Column:
        def replace_card(card: Column) -> Column:
            new_state = make_state(
                F.overlay(acc["text"], card, start), start + _CARD_CHARS
            )
            return F.when(card.isNotNull(), new_state).otherwise(acc)

        candidate = F.substr(value, start, F.lit(_CARD_CHARS))
        return eval_once(
            F.when(start > acc["done"], _pseudonymize_card(candidate, permute)),
            replace_card,
        )

    starts = F.sequence(F.lit(1), last_start, F.lit(_GROUP_CHARS))
    return F.aggregate(
        starts,
        make_state(value, F.lit(0)),
        process_window,
        lambda acc: F.when(acc["done"] > 0, acc["text"]),
    )


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN with valid check digits, preserving the country and any letters."""
    country = F.substring(value, 1, 2)
    check_digits = F.substring(value, 3, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(new_account: Column) -> Column:
        new_check_digits = 98 - _modulo_97(F.concat(new_account, country, F.lit("00")))
        return F.concat(country, F.format_string("%02d", new_check_digits), new_account)

    permuted = _replace_digits(
        account, _permute_digits(_extract_digits(account), permute, country)
    )
    return F.when(
        _modulo_97(F.concat(account, country, check_digits)) == 1,
        eval_once(permuted, build_iban),
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN with an area of 1 to 899 (except 666) and a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[idx].cast("bigint") for idx in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - 1 - (area > 666).cast("bigint"), group - 1, serial - 1)

    def format_ssn(new_ranks: Column) -> Column:
        new_area = new_ranks[0] + 1 + (new_ranks[0] >= 665).cast("bigint")
        return F.format_string(
            "%03d-%02d-%04d", new_area, new_ranks[1] + 1, new_ranks[2] + 1
        )

    return F.when(
        is_valid,
        eval_once(permute(ranks, F.lit([898, 99, 9999]), F.lit("")), format_ssn),
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, keeping its prefix: 1 in North America, two digits elsewhere."""

    def build_pseudonym(digits: Column) -> Column:
        is_international = value.rlike(r"^\+[2-9]")
        prefix_len = F.when(is_international, 2).otherwise(F.size(digits) - 10)
        prefix = F.slice(digits, 1, prefix_len)
        number = F.slice(digits, prefix_len + 1, F.size(digits))
        region = F.when(is_international, F.array_join(prefix, "")).otherwise("1")
        return _replace_digits(
            value, F.concat(prefix, _permute_digits(number, permute, region))
        )

    return eval_once(_extract_digits(value), build_pseudonym)


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255, preserving each octet's digit count."""
    octets = F.split(value, r"\.").cast("array<bigint>")

    def select_by_width(*choices: int) -> Column:
        return F.transform(
            octets, lambda octet: F.element_at(F.lit([*choices]), F.length(octet))
        )

    lower_bounds = select_by_width(0, 10, 100)
    ranks = F.zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    permuted = permute(
        ranks, select_by_width(10, 90, 156), F.array_join(lower_bounds, ".")
    )
    new_octets = F.zip_with(permuted, lower_bounds, lambda rank, low: rank + low)
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _pseudonymize_ipv6(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv6 address, preserving each group's width and leading zeros.

    The address must have eight groups, or fewer groups and one ``::``.
    """
    is_compressed = F.regexp_count(value, F.lit("[^:]+")) < 8
    significant_pattern = f"[1-9A-Fa-f]{_HEX}*"
    groups = F.regexp_extract_all(value, F.lit(significant_pattern), 0)

    def build_pseudonym(lower_bounds: Column) -> Column:
        ranks = F.zip_with(
            groups, lower_bounds, lambda x, low: F.conv(x, 16, 10).cast("int") - low
        )
        radices = F.transform(lower_bounds, lambda low: 15 * low)
        permuted = permute(ranks, radices, F.array_join(lower_bounds, ":"))
        new_groups = F.zip_with(
            permuted, lower_bounds, lambda rank, low: F.hex(rank + low)
        )
        return _match_case(
            value, _interleave(F.split(value, significant_pattern), new_groups)
        )

    lower_bounds = F.transform(groups, lambda x: F.pow(16, F.length(x) - 1).cast("int"))
    return F.when(
        is_compressed == value.contains("::"), eval_once(lower_bounds, build_pseudonym)
    )


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid calendar date. Ambiguous dates with slashes are parsed month first."""
    epoch = F.lit(_FIRST_DAY.isoformat()).cast("date")
    low_radix = _DAY_RADICES[1]
    parsed_dates = {fmt: F.try_to_date(value, fmt) for fmt in _DATE_FORMATS}

    def permute_day(day_offset: Column) -> Column:
        digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
        return F.when(
            day_offset.isNotNull(), permute(digits, F.lit([*_DAY_RADICES]), F.lit(""))
        )

    def format_date(digits: Column) -> Column:
        day = F.date_add(epoch, (digits[0] * low_radix + digits[1]).cast("int"))
        return first_match(
            (parsed.isNotNull(), F.date_format(day, fmt))
            for fmt, parsed in parsed_dates.items()
        )

    return eval_once(
        eval_once(F.datediff(F.coalesce(*parsed_dates.values()), epoch), permute_day),
        format_date,
    )


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email, preserving the domain, punctuation, character classes and case."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def encode_char(character: Column) -> Column:
        code = F.ascii(character)
        ranges = [(code.between(ord(a), ord(z)), ord(a), ord(z)) for a, z in _ALPHABETS]
        start = F.coalesce(first_match((cond, F.lit(a)) for cond, a, _ in ranges), code)
        radix = F.coalesce(
            first_match((cond, F.lit(z - a + 1)) for cond, a, z in ranges), F.lit(1)
        )
        return F.struct(
            start.alias("first"), radix.alias("radix"), (code - start).alias("digit")
        )

    def permute_local_part(encoded: Column) -> Column:
        digits = permute(encoded["digit"], encoded["radix"], F.lower(domain))
        characters = F.zip_with(
            encoded["first"],
            digits,
            lambda a, digit: F.format_string("%c", (a + digit).cast("int")),
        )
        return F.array_join(characters, "")

    encoded = F.transform(F.regexp_extract_all(local_part, F.lit("."), 0), encode_char)
    return F.concat(eval_once(encoded, permute_local_part), F.lit("@"), domain)


def _pseudonymize_access_key(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a hex value assigned to a name such as ``token``, preserving the name."""
    hex_value = F.regexp_extract(value, f"{_HEX}+$", 0)
    prefix = F.left(value, F.length(value) - F.length(hex_value))
    return F.concat(prefix, _pseudonymize_hex(hex_value, permute))


def _pseudonymize_hex(value: Column, permute: Permutation) -> Column:
    """Pseudonymize all hex digits as a single array, preserving separators."""
    digits = F.transform(
        F.regexp_extract_all(value, F.lit(_HEX), 0), lambda x: F.conv(x, 16, 10)
    )
    permuted = eval_once(
        digits,
        lambda arr: permute(arr, F.array_repeat(F.lit(16), F.size(arr)), F.lit("")),
    )
    new_digits = F.transform(permuted, lambda digit: F.hex(digit))
    return _match_case(value, _interleave(F.split(value, _HEX), new_digits))


_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_IPV6_GROUP = rf"(?::{_HEX}{{1,4}})"
_END_BOUNDARY = r"(?![A-Za-z\d]|\.\d)"

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the
# check digits. Only the length separates these IBANs from a short trailing token such as "EUR".
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_ACCOUNT = "|".join(
    [
        *(
            rf"(?<=(?:{codes})\d\d)(?: ?[A-Z\d]{{4}}){{{n}}}"
            for n, codes in _IBAN_GROUPS.items()
        ),
        r"(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    ]
)

PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "iban", rf"[A-Z]{{2}}\d\d(?:{_IBAN_ACCOUNT}){_END_BOUNDARY}", _pseudonymize_iban
    ),
    PiiType(
        "card",
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3,63}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}"
        rf"(?!(?<={_YEAR})[-/]\d\d[-/]\d\d(?!\d))",
        _pseudonymize_card_sequence,
    ),
    PiiType(
        "social_security_number",
        rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}",
        _pseudonymize_ssn,
    ),
    PiiType(
        "phone",
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        rf"|\+[2-9]\d(?:[ .()-]{{0,2}}\d){{6,13}}){_END_BOUNDARY}",
        _pseudonymize_phone,
    ),
    PiiType(
        "ip_address",
        rf"(?:(?:0|[1-9]\d{{0,2}})\.){{3}}(?:0|[1-9]\d{{0,2}}){_END_BOUNDARY}",
        _pseudonymize_ipv4,
    ),
    PiiType(
        "ipv6_address",
        rf"{_HEX}{{4}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})(?!:+{_HEX}){_END_BOUNDARY}",
        _pseudonymize_ipv6,
    ),
    PiiType(
        "hardware_address",
        rf"(?<!\b{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX}){_END_BOUNDARY}",
        _pseudonymize_hex,
    ),
    PiiType(
        "date",
        rf"(?:{_YEAR}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]{_YEAR}"
        rf"|{_MONTH} \d\d?, {_YEAR}|\d\d? {_MONTH} {_YEAR})(?!\.?\d)",
        _pseudonymize_date,
    ),
    PiiType(
        "access_key",
        rf"(?i:token|secret|key)[\"']? ?[:=] ?[\"']?{_HEX}{{20,128}}{_END_BOUNDARY}",
        _pseudonymize_access_key,
    ),
)


def pseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize PII in ``text`` and list the type of each replaced value in ``replaced``.

    Values that fail validation are left unchanged. Anyone with the ``secret``, or with the derived
    keys visible in Spark's query plans, can reverse the pseudonyms.

    Each input row produces one output row without a shuffle, so duplicates are preserved and empty
    input returns no rows. Null or empty text is returned unchanged with an empty list, and long
    text is scanned in full. Other columns pass through, including nulls, except that an existing
    ``replaced`` column is overwritten.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    text = F.col("text")
    pattern = rf"(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})"

    def make_result(new_text: Column, type_names: Column) -> Column:
        return F.struct(
            new_text.alias("text"), type_names.cast("array<string>").alias("replaced")
        )

    def apply_replacements(replacements: Column) -> Column:
        new_text = _interleave(F.split(text, pattern), replacements["text"])
        return make_result(new_text, F.array_compact(replacements["kind"]))

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda value: _build_replacement(value, secret, pii_types),
    )
    # Prefilter on a digit, "@" or ":". Every PII type needs one, and this check is much cheaper.
    result = F.when(text.rlike(r"[\d@:]"), eval_once(replacements, apply_replacements))
    return with_struct_fields(
        docs, result.otherwise(make_result(text, F.array())), _RESULT_SCHEMA
    )


def _build_replacement(
    value: Column, secret: str, pii_types: Iterable[PiiType]
) -> Column:
    """Return a struct of a match's replacement text and its PII type (null if invalid)."""

    def pseudonymize_as(pii_type: PiiType) -> Column:
        key = sha256(f"{pii_type.name}|{secret}".encode()).hexdigest()
        return eval_once(
            pii_type.pseudonym(value, partial(feistel, key)),
            lambda pseudonym: F.struct(
                F.coalesce(pseudonym, value).alias("text"),
                F.when(pseudonym.isNotNull(), pii_type.name).alias("kind"),
            ),
        )

    return first_match(
        (value.rlike(f"^(?:{pii_type.pattern})$"), pseudonymize_as(pii_type))
        for pii_type in pii_types
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    parts = F.zip_with(
        segments, replacements, lambda segment, repl: F.concat_ws("", segment, repl)
    )
    return F.array_join(parts, "")


def _match_case(value: Column, upper: Column) -> Column:
    return eval_once(
        upper, lambda text: F.when(value.rlike("[A-F]"), text).otherwise(F.lower(text))
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the decimal digits in ``value`` with ``digits``, preserving other characters."""
    return _interleave(F.split(value, r"\d"), digits)


def _permute_digits(digits: Column, permute: Permutation, tweak: Column) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)), tweak)


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""
    terms = F.transform(
        F.reverse(digits),
        lambda digit, idx: digit
        + idx % 2 * F.when(digit < 5, digit).otherwise(digit - 9),
    )
    return (
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, term: acc + term) % 10
    )


def _modulo_97(value: Column) -> Column:
    """Return ``value`` modulo 97, with the letters A to Z expanded to the numbers 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(
        F.regexp_extract_all(value, F.lit(r"[A-Z\d]"), 0), F.lit(0), update_remainder
    )
