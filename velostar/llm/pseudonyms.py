"""Pseudonyms for personal data that keep their format, as Spark column expressions only.

Cards, telephone numbers, identity numbers, addresses of machines, dates and
keys are found, validated and replaced by other valid values of the same form.
The replacement is a keyed permutation (a Feistel network), so different values
of a kind stay different and equal values stay equal across all documents.
Without the key the values cannot be told.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import read_table

ROUNDS = 10
DIGITS, HEX, CAPITALS = "0123456789", "0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY_SETTING = "spark.velostar.pseudonym.key"
# Seven cycles of 28 years: 71,589 days, the product of these two numbers.
FIRST_DAY, DAY_BASES = "1901-01-01", (147, 487)

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What each kind looks like, the first fitting kind wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?:token|password|secret|key)[ ]?[=:][ ]?[\"']?[0-9a-f]{16,64}(?![0-9A-Za-z])",
    "access_key": r"(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "iso_date": r"(?<![\d-])\d{4}-\d\d-\d\d(?!-?\d)",
    "date": r"(?<![\d/.])\d\d([/.])\d\d\1\d{4}(?![/.]?\d)",
    "identity": r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # Without a country's code: French, Spanish and German forms.  Three groups of three digits may be any number.
    "national_phone": r"(?<!\d)(?:0[1-9](?:[ .-]?\d\d){4}|[6-9]\d\d(?:[ .-]\d\d){3}|0[1-9]\d{1,3}[ /-]\d{6,8})(?!\d)",
    # Groups of digits, 13 or more digits in all.  Which groups are a card is seen from the check digit.
    "card": r"(?<!\d)(?=\d(?:[ -]?\d){12})\d[\d -]{11,}\d(?!\d)",
}

#: How cards are written: in one piece, in groups of four, or as four, six and the rest.
CARD_GROUPS = r"\d{13,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,4})?|\d{4}[ -]\d{6}[ -]\d{4,5}"


def _keyed(key: str, *parts: Column) -> Column:
    """64 hex digits that depend on the key and the parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)).cast("binary"), 256)


def permute(text: Column, alphabet: str, key: str) -> Column:
    """A keyed permutation of the texts over ``alphabet`` with as many characters (2 to 64)."""

    def shifted(half: Column, stream: Column) -> Column:
        def one(i: Column) -> Column:
            place = F.instr(F.lit(alphabet), F.substr(half, i, F.lit(1))) - 1
            shift = F.conv(F.substr(stream, 2 * i - 1, F.lit(2)), 16, 10).cast("int")
            return F.substr(F.lit(alphabet), (place + shift) % len(alphabet) + 1, F.lit(1))

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), one), "")

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))

    def swap(state: Column, turn: Column) -> Column:
        stream = _keyed(key, F.lit(alphabet), turn, F.length(text), state["b"])
        return F.struct(state["b"].alias("a"), shifted(state["a"], stream).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap, lambda s: F.concat(s["a"], s["b"]))


def permute_day(day: Column, key: str) -> Column:
    """A keyed permutation of the days from 1901 to 2096; null for other days."""
    a, b = DAY_BASES
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))

    def moved(own: Column, turn: Column, other: Column, base: int) -> Column:
        return ((own + F.conv(F.substring(_keyed(key, turn, other), 1, 12), 16, 10).cast("long")) % base).cast("int")

    def turn(state: Column, i: Column) -> Column:
        x = moved(state["x"], i, state["y"], a)
        return F.struct(x.alias("x"), moved(state["y"], -i, x, b).alias("y"))

    start = F.struct(F.floor(number / b).cast("int").alias("x"), (number % b).cast("int").alias("y"))
    place = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: s["x"] * b + s["y"])
    return F.when((number >= 0) & (number < a * b), F.date_add(F.lit(FIRST_DAY).cast("date"), place))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order, everything between them kept."""

    def one(i: Column) -> Column:
        own = F.substr(text, i, F.lit(1))
        return F.when(own.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")


def _last_permuted(digits: Column, changed: int, key: str) -> Column:
    """The last ``changed`` digits permuted, those before them kept."""
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - changed), permute(F.substring(digits, -changed, changed), DIGITS, key))


def _card(text: Column, key: str) -> Column:
    """Another number with a right check digit and the same first digit."""
    digits = _digits(text)
    body = F.concat(F.substring(digits, 1, 1), permute(F.substr(digits, F.lit(2), F.length(digits) - 2), DIGITS, key))
    checked = F.filter(F.array(*map(F.lit, DIGITS)), lambda c: F.call_function("luhn_check", F.concat(body, c)))
    return _refilled(text, F.concat(body, checked[0]))


def _cards(text: Column, key: str) -> Column:
    """The cards among groups of digits replaced, other groups kept, such as an expiry date behind a card.

    A card is a row of whole groups with 13 to 19 digits in all and a right
    check digit.  Among other digits its groups must be those that cards have.
    Of several rows one with 16 digits counts first, then the longest.
    """
    # An array of one gives its value a name, so that it is worked out once.
    groups = F.array(F.regexp_extract_all(text, F.lit(r"\d+[ -]*"), F.lit(0)))
    return F.transform(groups, lambda g: _in_groups(g, key))[0]


def _in_groups(groups: Column, key: str) -> Column:
    """The groups as one text, with the cards among them replaced."""

    def card_at(i: Column) -> Column:
        """The card that begins with the i-th group: how many groups it has, and its text; null if there is none."""
        lengths = F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - i + 1))

        def row(n: Column) -> Column:
            text = F.array_join(F.slice(groups, i, n), "")
            return F.struct((F.length(_digits(text)) == 16).alias("usual"), n.alias("n"), text.alias("t"))

        def valid(r: Column) -> Column:
            alone = (r["n"] == F.size(groups)) & r["t"].rlike(r"^\d(?:[ -]?\d){12,18}$")
            return (alone | r["t"].rlike(f"^(?:{CARD_GROUPS})[ -]*$")) & F.call_function("luhn_check", _digits(r["t"]))

        return F.array_max(F.filter(F.transform(lengths, row), valid))

    def turn(state: Column, i: Column) -> Column:
        def add(card: Column) -> Column:
            text = F.when(card.isNull(), F.element_at(groups, i)).otherwise(_card(card["t"], key))
            return F.struct(F.concat(state["done"], text).alias("done"), (i + F.coalesce(card["n"], F.lit(1))).alias("next"))

        return F.when(i < state["next"], state).otherwise(F.transform(F.array(card_at(i)), add)[0])

    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, turn, lambda s: s["done"])


def _address(text: Column, key: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: F.lower(F.lpad(F.hex(o.cast("long")), 2, "0")))
    changed = permute(F.array_join(octets, ""), HEX, key)
    return F.array_join(F.transform(F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: F.conv(F.substr(changed, i, F.lit(2)), 16, 10)), ".")


def _date(text: Column, key: str, *formats: str) -> Column:
    """By the first format that fits; null if the text is no day of the calendar."""
    return F.coalesce(*(F.date_format(permute_day(F.try_to_date(text, f), key), f) for f in formats))


def _slashed(text: Column, key: str) -> Column:
    return F.replace(_date(F.replace(text, F.lit("."), F.lit("/")), key, "dd/MM/yyyy", "MM/dd/yyyy"), F.lit("/"), F.substring(text, 3, 1))


def _email(text: Column, key: str) -> Column:
    """Twelve letters for the name; the provider is kept."""
    name = F.translate(F.substring(_keyed(key, F.lower(text)), 1, 12), DIGITS, "ghijklmnop")
    return F.concat(name, F.lit("@"), F.substring_index(text, "@", -1))


def _secret(text: Column, key: str) -> Column:
    value = F.regexp_extract(text, "[0-9a-f]{16,64}$", 0)
    return F.concat(F.substr(text, F.lit(1), F.length(text) - F.length(value)), permute(value, HEX, key))


REPLACEMENTS: dict[str, Callable[[Column, str], Column]] = {
    "email": _email,
    "secret": _secret,
    "access_key": lambda text, key: F.concat(F.lit("AKIA"), permute(F.substring(text, 5, 16), CAPITALS, key)),
    "address": _address,
    "iso_date": lambda text, key: _date(text, key, "yyyy-MM-dd"),
    "date": _slashed,
    "identity": lambda text, key: _refilled(text, _last_permuted(_digits(text), 6, key)),
    "phone": lambda text, key: F.when(F.length(_digits(text)) >= 10, _refilled(text, _last_permuted(_digits(text), 9, key))),
    "national_phone": lambda text, key: _refilled(text, _last_permuted(_digits(text), 7, key)),
    "card": _cards,
}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it is not valid."""
    kinds = ((value.rlike(f"^(?:{p})$"), REPLACEMENTS[kind](value, f"{key}|{kind}")) for kind, p in PATTERNS.items())
    first, *others = kinds
    return F.coalesce(reduce(lambda done, kind: done.when(*kind), others, F.when(*first)), value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; every other column and row is as it was.

    Null and empty texts stay, and so do values that are not valid, such as
    numbers with a wrong check digit.  Dates with slashes or dots are read day
    first, or month first where that is no date.
    """
    # Groups that a pattern refers back to are named, since the patterns are joined.
    found = "|".join(p.replace("([/.])", "(?<sep>[/.])").replace(r"\1", r"\k<sep>") for p in PATTERNS.values())
    text = F.col("text")
    between = F.split(text, found, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(found), F.lit(0)), lambda v: pseudonym(v, key))
    mixed = F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn("text", F.when(text.rlike("[0-9@]"), F.array_join(mixed, "")).otherwise(text))


def setting_key(spark: SparkSession) -> str:
    """The secret key from the session's settings, or a new one for this call.

    Only runs with the same key give a value the same pseudonym.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text)`` of the ``documents`` table with pseudonyms in place of personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, setting_key(spark))
