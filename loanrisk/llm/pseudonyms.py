"""Personal data in texts, replaced by pseudonyms of the same format.

Card and account numbers with a right check digit, phone numbers, network
addresses, calendar dates, mail addresses and secret tokens are found and their
letters and digits permuted by a keyed Feistel network within their format: a
card stays a valid card, a date a date. The permutation depends only on the
key and the value, so equal values get equal pseudonyms in every document,
different values of a format get different ones, and whoever has the key can
undo it. Numbers that fail their check are left alone.

Everything is a column expression; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Days are permuted as two numbers below this, so the calendar has its square: 1900-01-01 to 2099-08-05.
DAY_BASE = 270


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(values: Column, sizes: Column, key: str, kind: str, undo: bool = False) -> Column:
    """``values`` permuted among all arrays whose i-th number is below ``sizes[i]``.

    Each round adds to one half of the array numbers drawn from a keyed hash of
    the other half.
    """
    def one_round(state: Column, number: Column, size: Column) -> Column:
        half = F.floor(F.size(state) / 2)
        first, second = F.slice(state, 1, half), F.slice(state, half + 1, F.size(state))
        even = number % 2 == 0

        def moved(part: Column, sizes: Column, other: Column) -> Column:
            def added(prefix: Column) -> Column:
                def shift(place: Column) -> Column:
                    return F.conv(F.substring(F.sha2(F.concat_ws("|", prefix, place.cast("string")), 256), 1, 12), 16, 10).cast("long")
                numbered = F.zip_with(part, sizes, lambda v, s: F.struct(v.alias("v"), s.alias("s")))
                return F.transform(numbered, lambda x, i: F.pmod(x["v"] - shift(i) % x["s"] if undo else x["v"] + shift(i) % x["s"], x["s"]))
            seed = F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.array_join(other.cast("array<string>"), ","))
            return _let(seed, added)

        return F.when(even, F.concat(moved(first, F.slice(size, 1, half), second), second)).otherwise(
            F.concat(first, moved(second, F.slice(size, half + 1, F.size(state)), first)))

    order = list(range(ROUNDS))[::-1] if undo else list(range(ROUNDS))
    return _let(sizes, lambda size: F.aggregate(F.array(*map(F.lit, order)), values.cast("array<bigint>"),
                                                lambda state, number: one_round(state, number, size)))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


#: Characters that are permuted among themselves: digits, and letters by case, accented ones apart.
CLASSES = ("09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ")


def _by_class(c: Column, value: Callable[[str, str], int], otherwise: int) -> Column:
    found = F.lit(otherwise)
    for first, last in CLASSES:
        found = F.when(c.between(first, last), value(first, last)).otherwise(found)
    return found.cast("long")


def _in_class(c: Column) -> Column:
    return _by_class(c, lambda a, b: 1, 0) == 1


def permute_characters(text: Column, key: str, kind: str, undo: bool = False) -> Column:
    """``text`` with its letters and digits permuted, each within its class; other characters stay."""
    def first(c: Column) -> Column:
        return _by_class(c, lambda a, b: ord(a), 0)

    def permuted(chars: Column) -> Column:
        sizes = F.transform(chars, lambda c: _by_class(c, lambda a, b: ord(b) - ord(a) + 1, 1))
        moved = feistel(F.transform(chars, lambda c: F.ascii(c) - first(c)), sizes, key, kind, undo)
        return F.zip_with(chars, moved, lambda c, v: F.char(first(c) + v))

    return _refill(text, _let(F.filter(_characters(text), _in_class), permuted))


def _refill(text: Column, made: Column) -> Column:
    """``text`` with its letters and digits replaced by the characters ``made``, in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))

    def filled(new: Column) -> Column:
        def step(state: Column, c: Column) -> Column:
            ours = _in_class(c)
            return F.struct(F.concat(state["out"], F.when(ours, F.element_at(new, state["used"] + 1)).otherwise(c)).alias("out"),
                            (state["used"] + ours.cast("int")).alias("used"))
        return F.aggregate(_characters(text), start, step, lambda state: state["out"])

    return _let(made, filled)


def _permute_mail(text: Column, key: str, undo: bool) -> Column:
    """The name before the @ is permuted; the domain stays."""
    name = F.substring_index(text, "@", 1)
    return F.concat(permute_characters(name, key, "mail", undo), F.substr(text, F.length(name) + 1))


def _permute_phone(text: Column, key: str, undo: bool) -> Column:
    """All but the country code is permuted."""
    code = F.regexp_extract(text, r"^\+\d{1,3}(?=[ .(-])|^\+\d\d|^", 0)
    return F.concat(code, permute_characters(F.substr(text, F.length(code) + 1), key, "phone", undo))


def luhn_sum(digits: Column) -> Column:
    """The sum that ten divides if a card number is valid; ``digits`` are characters."""
    def doubled(c: Column, place: Column) -> Column:
        value = c.cast("long") * (1 + (F.size(digits) - 1 - place) % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(digits, doubled), F.lit(0).cast("long"), lambda a, b: a + b)


def _digits(text: Column) -> Column:
    return _characters(F.regexp_replace(text, "[^0-9]", ""))


def _permute_card(text: Column, key: str, undo: bool) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    body = F.transform(F.slice(_digits(text), 1, F.size(_digits(text)) - 1), lambda c: c.cast("long"))
    moved = F.transform(feistel(body, F.transform(body, lambda _: F.lit(10).cast("long")), key, "card", undo),
                        lambda v: v.cast("string"))

    def with_check(new: Column) -> Column:
        check = F.pmod(-luhn_sum(F.concat(new, F.array(F.lit("0")))), F.lit(10))
        return F.concat(new, F.array(check.cast("string")))

    return _refill(text, _let(moved, with_check))


def _remainder_97(text: Column) -> Column:
    """An account number as one decimal number (letters count from 10), modulo 97."""
    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - ord("0")).otherwise(F.ascii(c) - ord("A") + 10)
        return ((rest * F.when(value > 9, 100).otherwise(10) + value) % 97).cast("long")

    return F.aggregate(_characters(text), F.lit(0).cast("long"), step)


def _account_is_valid(text: Column) -> Column:
    plain = F.regexp_replace(text, " ", "")
    return _remainder_97(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))) == 1


def _permute_account(text: Column, key: str, undo: bool) -> Column:
    """All but the country is permuted; the two digits after it are the new check digits."""
    plain = F.regexp_replace(text, " ", "")
    country = F.substring(plain, 1, 2)
    body = permute_characters(F.substr(plain, F.lit(5)), key, "account", undo)

    def with_check(new: Column) -> Column:
        check = F.lpad((98 - _remainder_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        return _characters(F.concat(country, check, new))

    return _refill(text, _let(body, with_check))


def _octets(text: Column) -> Column:
    return F.transform(F.split(text, r"\."), lambda x: x.cast("long"))


def _permute_address(text: Column, key: str, undo: bool) -> Column:
    sizes = F.array(*[F.lit(256).cast("long")] * 4)
    return F.array_join(F.transform(feistel(_octets(text), sizes, key, "address", undo), lambda v: v.cast("string")), ".")


def _day(text: Column) -> Column:
    """Days from the first day to a date written year first or day first; null if there is no such date."""
    iso = F.regexp_replace(text, r"^(\d\d)[./](\d\d)[./](\d{4})$", "$3-$2-$1")
    return F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))


def _permute_date(text: Column, key: str, undo: bool) -> Column:
    base = F.lit(DAY_BASE).cast("long")
    parts = F.array(F.floor(_day(text) / base), _day(text) % base)
    moved = _let(feistel(parts, F.array(base, base), key, "date", undo), lambda m: m[0] * base + m[1])
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int"))
    return F.when(text.rlike(r"^\d{4}"), F.date_format(day, "yyyy-MM-dd")).when(
        F.contains(text, F.lit("/")), F.date_format(day, "dd/MM/yyyy")).otherwise(F.date_format(day, "dd.MM.yyyy"))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: where it stands in a text, the shape that tells it from the others, its check."""
    name: str
    pattern: str
    shape: str
    permute: Callable[[Column, str, bool], Column]
    valid: Callable[[Column], Column] = lambda text: F.lit(True)


# The first kind whose shape fits decides; earlier patterns win where two could match.
KINDS = (
    Kind("mail", r"""[^\s@<>()\[\]{}"',;:|]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}""", "@", _permute_mail),
    Kind("secret", r"""(?<=(?i:token|key|secret|password)\s{0,3}[=:]\s{0,3}["']{0,1})[A-Za-z0-9+/_-]{16,256}+(?![A-Za-z0-9+/_-])""",
         r"^(?=.*[A-Za-z])(?=.*\d)[A-Za-z0-9+/_-]+$(?<!^[A-Z]{2}\d{2}[A-Z0-9]{11,30})",
         lambda text, key, undo: permute_characters(text, key, "secret", undo)),
    Kind("phone", r"(?:\+\d{1,3} )?\(\d{3}\) ?\d{3}-\d{4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)|\d{3}-\d{2,3}-\d{4}(?![\w-])",
         r"^[+(]|^\d{3}-\d{2,3}-\d{4}$", _permute_phone),
    Kind("address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", r"^\d+(?:\.\d+){3}$", _permute_address,
         lambda text: F.forall(_octets(text), lambda v: v < 256)),
    Kind("date", r"\d{4}-\d\d-\d\d(?![\w-])|\d\d/\d\d/\d{4}(?![\w/])|\d\d\.\d\d\.\d{4}(?!\w)",
         r"^\d{4}-\d\d-\d\d$|^\d\d[./]\d\d[./]\d{4}$", _permute_date,
         lambda text: F.coalesce(_day(text).between(0, DAY_BASE ** 2 - 1), F.lit(False))),
    Kind("account", r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)", r"^[A-Z]{2}\d{2}",
         _permute_account, _account_is_valid),
    Kind("card", r"\d(?:[ -]?\d){12,18}(?![\w-])", r"^[\d -]+$", _permute_card, lambda text: luhn_sum(_digits(text)) % 10 == 0),
)
PATTERN = r"(?<![\w.+-])(?:" + "|".join(kind.pattern for kind in KINDS) + ")"


def pseudonymise(text: Column, key: str, undo: bool = False) -> Column:
    """``text`` with all personal data replaced; with ``undo`` pseudonyms are turned back. Null stays null."""
    def replaced(found: Column) -> Column:
        out = found
        for kind in reversed(KINDS):
            new = F.when(kind.valid(found), kind.permute(found, key, undo)).otherwise(found)
            out = F.when(found.rlike(kind.shape), new).otherwise(out)
        return out

    found = F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), replaced)
    between = F.split(text, PATTERN, -1)
    whole = F.array_join(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return F.when(text.rlike(PATTERN), whole).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; ``n_chars``, if there, follows the text. Other columns and all rows stay.

    Null and empty texts stay as they are; an empty table gives no rows.
    """
    out = docs.withColumn("text", pseudonymise(F.col("text").cast("string"), key, undo))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))
    return out
