"""Format-preserving pseudonymization of PII in free text, using Spark SQL functions only.

A value that passes its format's validation is replaced by another valid value of the same length and punctuation. The
replacement is a keyed permutation: equal values get equal pseudonyms in every document and run, different values
never share one, and no lookup table or shuffle is needed.
"""

import datetime
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.feistel import FeistelCipher
from fundloom.llm.frames import bind_once, expand_struct

DIGITS = "0123456789"
HEX_LETTERS = "abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Dates are permuted within the 50 four-year cycles from 1900 to 2099.
_FIRST_YEAR, _CYCLES = 1900, 50

# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# Country calling codes by national phone number length. All other countries are assumed to use ten digits.
_CALLING_CODES_BY_LENGTH = {
    8: "45|47|65|852",
    9: "27|31|32|33|34|41|46|48|61|351|353|420",
    10: r"\d{1,3}",
}

# Word characters for boundary checks. Caseless scripts such as Chinese are excluded: they put no space around numbers.
_WORD_CHARS = r"\p{Lu}\p{Ll}\d"


class PiiFormat(NamedTuple):
    """A regex that matches candidates, and a function that returns a candidate's pseudonym, or null if it is invalid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _keep_symbols(value: Column, symbols: str) -> Column:
    return F.lower(F.regexp_replace(value, f"(?i)[^{symbols}]", ""))


def _fill_template(template: Column, symbols: str, replacement: Column) -> Column:
    """Replace the template's ``symbols`` with the replacement's characters, preserving punctuation and letter case."""

    def replace_symbol(new: Column, segment: Column, index: Column) -> Column:
        old = F.right(segment, F.lit(1))
        symbol = F.substring(new, index + 1, 1)
        cased = F.when(old == F.lower(old), symbol).otherwise(F.upper(symbol))
        return F.when(symbol == "", segment).otherwise(
            F.overlay(segment, cased, F.length(segment))
        )

    segments = F.split(template, f"(?i)(?<=[{symbols}])")
    filled = bind_once(
        replacement,
        lambda new: F.transform(
            segments, lambda segment, index: replace_symbol(new, segment, index)
        ),
    )
    return F.array_join(filled, "")


def _permute(
    value: Column, cipher: FeistelCipher, tweak: Column, letters: str = LETTERS
) -> Column:
    """Permute a string of digits and lower-case ``letters`` so that digits stay digits and letters stay letters."""

    def alphabet(character: Column) -> Column:
        return F.when(character <= "9", DIGITS).otherwise(letters)

    def permute_characters(characters: Column) -> Column:
        digits = F.transform(
            characters, lambda character: F.position(character, alphabet(character)) - 1
        )
        permuted = cipher(
            digits,
            F.transform(characters, lambda character: F.length(alphabet(character))),
            tweak,
        )
        return F.zip_with(
            characters,
            permuted,
            lambda old, digit: F.substring(alphabet(old), (digit + 1).cast("int"), 1),
        )

    return F.array_join(bind_once(_split_characters(value), permute_characters), "")


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(_split_characters(F.reverse(payload)), luhn_term)
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)
    ).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit and recomputing the check digit.

    After a leading 1 or 2 the second digit is also preserved, so that the result does not start to look like a year.
    """

    def build_pseudonym(digits: Column) -> Column:
        payload = F.left(digits, F.length(digits) - 1)
        prefix_length = F.when(digits.rlike("^[12]"), 2).otherwise(1)
        permuted = F.concat(
            F.left(digits, prefix_length),
            _permute(F.substr(payload, prefix_length + 1), cipher, F.lit("card")),
        )
        with_checksum = bind_once(
            permuted, lambda new: F.concat(new, _luhn_check_digit(new))
        )
        return F.when(
            digits.endswith(_luhn_check_digit(payload)),
            _fill_template(value, DIGITS, with_checksum),
        )

    return bind_once(_keep_symbols(value, DIGITS), build_pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.lpad(98 - remainder, 2, "0")


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""

    def build_pseudonym(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        checksum = F.substring(iban, 3, 2)
        account = F.substr(iban, F.lit(5))
        permuted = _permute(account, cipher, F.concat(F.lit("iban "), country))
        with_checksum = bind_once(
            permuted,
            lambda new: F.concat(country, _iban_check_digits(country, new), new),
        )
        return F.when(
            checksum == _iban_check_digits(country, account),
            _fill_template(value, DIGITS + LETTERS, with_checksum),
        )

    return bind_once(_keep_symbols(value, DIGITS + LETTERS), build_pseudonym)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group from 01 and serial from 0001."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), serial - 1, group - 1)

    def format_ssn(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[2] + 1,
            new[1] + 1,
        )

    return F.when(
        is_valid,
        bind_once(cipher(digits, F.lit([898, 9999, 99]), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))

    def radix(octet: Column) -> Column:
        return F.element_at(F.lit([10, 90, 156]), F.length(octet))

    def to_digit(octet: Column) -> Column:
        return octet.cast("int") - lower_bound(octet)

    octets = F.split(value, r"\.")
    is_valid = F.forall(
        octets, lambda octet: to_digit(octet).between(0, radix(octet) - 1)
    )
    permuted = cipher(
        F.transform(octets, to_digit), F.transform(octets, radix), F.lit("ip")
    )
    new_octets = F.zip_with(
        octets, permuted, lambda old, new: (lower_bound(old) + new).cast("string")
    )
    return F.when(is_valid, F.array_join(new_octets, "."))


def _cycle_days() -> list[str]:
    """Return the days of a four-year cycle as "<year in cycle>-<month>-<day>", in one comma-separated list per group.

    Days are grouped by the number of digits in the month and day, and by whether the day is after the 12th.
    """
    days = [
        datetime.date(2000, 1, 1) + datetime.timedelta(offset)
        for offset in range(4 * 365 + 1)
    ]
    group_by_day = {
        day: 3 * (day.month > 9) + (day.day > 9) + (day.day > 12) for day in days
    }
    return [
        ",".join(
            f"{day.year % 4}-{day.month}-{day.day}"
            for day in days
            if group_by_day[day] == n
        )
        for n in range(6)
    ]


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date. Unless the year leads, slashes mean month first where possible, and dots and dashes day first.

    Single-digit days and months stay single-digit, and days after the 12th stay after the 12th. A date therefore gets
    the same pseudonym in every format, and the result is parsed with the same field order as the original.
    """
    parts = F.split(value, "[-./]")
    month_first = value.contains("/") & (parts[0].cast("int") <= 12)
    # The field that each part holds: 0 for year, 1 for month and 2 for day.
    field_order = F.when(F.length(parts[0]) == 4, F.lit([0, 1, 2])).when(
        month_first, F.lit([1, 2, 0])
    )
    field_order = field_order.otherwise(F.lit([2, 1, 0]))
    year, month, day = (
        parts[F.array_position(field_order, field) - 1].cast("int")
        for field in range(3)
    )
    day_key = F.concat_ws("-", year % 4, month, day)

    def build_pseudonym(group_days: Column) -> Column:
        def permute_date(digits: Column, attempt: Column) -> Column:
            # 1900 had no 29 February, so a date that maps to it is permuted again (cycle walking).
            should_permute = (attempt == 1) | (digits[1] == 0) & (
                group_days[digits[0]] == "0-2-29"
            )
            return F.when(
                should_permute,
                cipher(
                    digits, F.array(F.size(group_days), F.lit(_CYCLES)), F.lit("date")
                ),
            ).otherwise(digits)

        def format_date(digits: Column) -> Column:
            cycle_date = F.split(group_days[digits[0]], "-").cast("array<int>")
            new_date = F.array(
                _FIRST_YEAR + 4 * digits[1] + cycle_date[0],
                cycle_date[1],
                cycle_date[2],
            )
            new_parts = F.zip_with(
                parts,
                field_order,
                lambda part, field: F.lpad(new_date[field], F.length(part), F.lit("0")),
            )
            return _fill_template(value, DIGITS, F.array_join(new_parts, ""))

        initial_digits = F.array(
            F.array_position(group_days, day_key) - 1, F.floor((year - _FIRST_YEAR) / 4)
        )
        return F.aggregate(F.lit([1, 2]), initial_digits, permute_date, format_date)

    matching_groups = F.filter(
        F.lit(_cycle_days()), lambda days: F.find_in_set(day_key, days) > 0
    )
    is_valid = year.between(_FIRST_YEAR, _FIRST_YEAR + 4 * _CYCLES - 1)
    is_valid &= F.concat_ws("-", year, month, day).try_cast("date").isNotNull()
    return F.when(
        is_valid, bind_once(F.split(matching_groups[0], ","), build_pseudonym)
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving a delimited country code and any digits before the last ten."""

    def build_pseudonym(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.length(digits) - 10,
            F.length(F.regexp_extract(value, r"^\+(\d{1,3})\D", 1)),
        )
        permuted = F.concat(
            F.left(digits, prefix_length),
            _permute(F.substr(digits, prefix_length + 1), cipher, F.lit("phone")),
        )
        return F.when(
            F.length(digits).between(8, 15), _fill_template(value, DIGITS, permuted)
        )

    return bind_once(_keep_symbols(value, DIGITS), build_pseudonym)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the ASCII letters and digits of an email's local part case-insensitively, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    permuted = _permute(
        _keep_symbols(local_part, DIGITS + LETTERS),
        cipher,
        F.concat(F.lit("email "), F.lower(domain)),
    )
    return F.concat(
        _fill_template(local_part, DIGITS + LETTERS, permuted), F.lit("@"), domain
    )


def _pseudonymize_hex_secret(value: Column, cipher: FeistelCipher) -> Column:
    return _fill_template(
        value,
        DIGITS + HEX_LETTERS,
        _permute(F.lower(value), cipher, F.lit("secret"), HEX_LETTERS),
    )


_IBAN_PATTERNS = [
    *(
        rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z\d]){{{size - 4}}}"
        for size, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
]
_PHONE_PATTERNS = [
    # An international number ends at the digit group that reaches its expected length, even if more numbers follow.
    *(
        rf"\+(?:{codes})(?=[ .-])(?:[ .-]?\d){{{digits}}}\d*+"
        for digits, codes in _CALLING_CODES_BY_LENGTH.items()
    ),
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    # If only spaces separate the groups, the last one must not be the start of a date or a card number.
    r"\d{3} \d{3} \d{4}(?![-./]\d|(?: \d{4}){3}(?! ?\d))",
    r"\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,9}){1,5}",
]
_CARD_PATTERN = (
    r"\d{13,19}|(?!19|20)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
)

# If several patterns match at the same position, the first takes precedence. No match may contain a newline, a comma
# or a semicolon.
PII_FORMATS: Mapping[str, PiiFormat] = {
    "email": PiiFormat(
        rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@(?:[A-Za-z\d-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    "hex_secret": PiiFormat(r"[\da-fA-F]{32,128}+", _pseudonymize_hex_secret),
    "iban": PiiFormat(
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymize_iban
    ),
    "card": PiiFormat(_CARD_PATTERN, _pseudonymize_card),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": PiiFormat(
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    "date": PiiFormat(
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d|(?:\d\d?/\d\d?/|\d\d\.\d\d\.|\d\d-\d\d-)\d{4}",
        _pseudonymize_date,
    ),
    "phone": PiiFormat("|".join(_PHONE_PATTERNS), _pseudonymize_phone),
}


def pseudonymize(
    documents: DataFrame, secret: str, formats: Mapping[str, PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms, and add the ``n_pseudonyms`` and ``pseudonym_kinds`` columns.

    Card numbers must pass the Luhn check, bank accounts the IBAN check, and social security numbers, IP addresses and
    dates their range checks. Invalid candidates and all other text are left unchanged. As with any permutation, a value
    maps to itself with probability 1/N, where N is the number of values in its format. Anyone who knows the secret, or
    can read its digest in the query plan, can ``reidentify`` the text.

    Candidates may overlap and are validated separately, so a false positive never hides a valid value inside or next
    to it. If valid candidates overlap, the first is replaced.

    All rows are kept and only ``text`` is read. Output columns overwrite existing columns of the same name. Null and
    empty texts are returned unchanged, with no pseudonyms. Text length is always preserved.
    """
    return expand_struct(
        documents, _replace_pii(F.col("text"), FeistelCipher(secret), formats)
    )


def reidentify(
    documents: DataFrame, secret: str, formats: Mapping[str, PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats."""
    return expand_struct(
        documents,
        _replace_pii(F.col("text"), FeistelCipher(secret, inverse=True), formats),
    )


def _replace_pii(
    text: Column, cipher: FeistelCipher, formats: Mapping[str, PiiFormat]
) -> Column:
    alternatives = "|".join(pii_format.pattern for pii_format in formats.values())
    # The lookahead is zero-width, so it finds the start of every candidate, even one inside another.
    candidate_pattern = (
        rf"(?<![{_WORD_CHARS}])(?=({alternatives})(?:(?![{_WORD_CHARS}])|(?=T\d\d:)))"
    )
    empty_kinds = F.array().cast("array<string>")

    def evaluate_candidate(value: Column) -> Column:
        def add_format(cases: Column, kind: str) -> Column:
            pseudonym = formats[kind].pseudonym(value, cipher)
            result = F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                pseudonym.alias("pseudonym"),
            )
            return F.when(
                value.rlike(f"^(?:{formats[kind].pattern})$"), result
            ).otherwise(cases)

        return reduce(add_format, reversed(formats), F.lit(None))

    def make_state(output: Column, kinds: Column, chars_to_skip: Column) -> Column:
        """Build the accumulator. ``ahead`` counts the upcoming characters that the last replacement already covers."""
        return F.struct(
            output.alias("text"), kinds.alias("kinds"), chars_to_skip.alias("ahead")
        )

    def process_segment(acc: Column, segment: Column) -> Column:
        def append_remainder(
            output: Column, kinds: Column, chars_to_skip: Column
        ) -> Column:
            remainder = F.substr(segment["text"], chars_to_skip + 1)
            return make_state(
                F.concat(output, remainder),
                kinds,
                F.greatest(chars_to_skip - F.length(segment["text"]), F.lit(0)),
            )

        def apply_replacement(match: Column) -> Column:
            output = F.concat(acc["text"], match["pseudonym"])
            kinds = F.concat(acc["kinds"], F.array(match["kind"]))
            return F.when(
                match["pseudonym"].isNotNull(),
                append_remainder(output, kinds, F.length(match["value"])),
            )

        replaced = F.when(
            acc["ahead"] == 0,
            bind_once(
                bind_once(segment["value"], evaluate_candidate), apply_replacement
            ),
        )
        return F.coalesce(
            replaced, append_remainder(acc["text"], acc["kinds"], acc["ahead"])
        )

    def process_clause(clause: Column) -> Column:
        # Split at the start of each candidate. The space ensures a leading segment even if a candidate comes first.
        padded = F.concat(F.lit(" "), clause)

        def fold_segments(splits: Column) -> Column:
            candidates = F.regexp_extract_all(padded, F.lit(candidate_pattern), 1)
            segments = F.arrays_zip(
                F.slice(splits, 2, F.size(splits)), candidates
            ).cast("array<struct<text string, value string>>")
            return F.aggregate(
                segments,
                make_state(F.substr(splits[0], F.lit(2)), empty_kinds, F.lit(0)),
                process_segment,
            )

        # Every format contains a digit or an at sign, and checking for one is far cheaper than matching the full regex.
        unchanged = make_state(clause, empty_kinds, F.lit(0))
        return F.when(
            clause.rlike(r"[\d@]"),
            bind_once(F.split(padded, candidate_pattern), fold_segments),
        ).otherwise(unchanged)

    def merge_clauses(clauses: Column) -> Column:
        kinds = F.coalesce(F.flatten(clauses["kinds"]), empty_kinds)
        summary_columns = F.size(kinds).alias("n_pseudonyms"), F.array_sort(
            F.array_distinct(kinds)
        ).alias("pseudonym_kinds")
        return F.struct(
            F.array_join(clauses["text"], "").alias("text"), *summary_columns
        )

    return bind_once(
        F.transform(
            F.regexp_extract_all(text, F.lit(r"[^\n,;]*+[\n,;]?"), 0), process_clause
        ),
        merge_clauses,
    )
