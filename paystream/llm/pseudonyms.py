"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses, social security numbers and dates are found by pattern
and checked by their own rules (check digit, ranges, the calendar). A value that passes is replaced by
another valid value of the same format: a Feistel network permutes all values of the format under a
secret key. Equal values get equal pseudonyms in every document, so records stay linked, and different
values stay different. The name in a mail address has no such format; its letters and digits are drawn
from a keyed digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
_SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
_CARD = r"(?<![\w-])(?:\d{13,19}|6\d{3}(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])"
#: A number after a phone number is not part of it if it is a value of its own.
_OTHER = rf"{_ADDRESS}|{_SECURITY}|{_PHONE}|{_CARD}|(?<![\w./-])(?:\d{{4}}-\d\d-\d\d|\d\d[./]\d\d[./]\d{{4}})(?!\w)"
#: With a plus sign and country code, 8 to 15 digits in any grouping.
_INTERNATIONAL = rf"(?<![\w+])\+[1-9](?:(?:[ ./()-]{{1,3}}(?!{_OTHER}))?\d){{7,14}}(?!\w)"
#: What each kind looks like. A value never starts or ends inside a longer word or number.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?![\w/-]|\.\d)",
    "address": _ADDRESS,
    "security": _SECURITY,
    "phone": f"(?:{_PHONE}|{_INTERNATIONAL})",
    "card": _CARD,
}
#: Prefixes under which card networks issue numbers.
CARD_PREFIX = r"^(?:2[2-7]|3[04-9]|[456]|8[12]|9792)"
#: Country codes; those of three digits are all that begin otherwise.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_FIRST_DAY = "1900-01-01"
_DAYS = (17, 4297)  # 17 x 4297 days make up the years 1900 to 2099


def _digest(key: Column | str, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts]), 256)


def _permute(a: Column, b: Column, of_a: Column, of_b: Column, key: Column | str, kind: str) -> Column:
    """A keyed permutation of the pairs with ``a`` below ``of_a`` and ``b`` below ``of_b``.

    Each Feistel round adds a keyed hash of one half to the other, modulo the other's range.
    """

    def mixed(half: Column, other: Column, size: Column, step: Column) -> Column:
        return F.pmod(half + F.conv(F.substring(_digest(key, kind, step, other), 1, 13), 16, 10).cast("bigint"), size)

    def turn(at: Column, step: Column) -> Column:
        one, two = at.getField("a"), at.getField("b")
        first = F.struct(mixed(one, two, of_a, step).alias("a"), two.alias("b"))
        second = F.struct(one.alias("a"), mixed(two, one, of_b, step).alias("b"))
        return F.when(step % 2 == 1, first).otherwise(second)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b")), turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: Column | str, kind: str) -> Column:
    """Other digits of the same number, which is at least 2 and at most 30."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    halves = (F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size))
    out = _permute(*halves, F.pow(F.lit(10), half).cast("bigint"), F.pow(F.lit(10), size - half).cast("bigint"), key, kind)
    return F.concat(F.lpad(out.getField("a").cast("string"), half, F.lit("0")), F.lpad(out.getField("b").cast("string"), size - half, F.lit("0")))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; all other characters stay."""

    def put(at: Column, char: Column) -> Column:
        out, rest = at.getField("out"), at.getField("rest")
        taken = F.struct(F.concat(out, F.substring(rest, 1, 1)).alias("out"), F.substring(rest, F.lit(2), F.length(rest)).alias("rest"))
        return F.when(char.rlike(r"\d"), taken).otherwise(F.struct(F.concat(out, char).alias("out"), rest.alias("rest")))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), digits.alias("rest")), put, lambda at: at.getField("out"))


def _card(value: Column, key: Column | str) -> Column:
    """Three digits after four groups of four belong to the card number only if its check digit says so."""
    luhn = lambda number: F.call_function("luhn_check", number)
    alone = value.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$") & ~luhn(_digits(value))
    value, rest = F.when(alone, F.substring(value, 1, 19)).otherwise(value), F.when(alone, F.substring(value, 20, 4)).otherwise("")
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 4), _permuted_digits(F.substring(digits, F.lit(5), F.length(digits) - 5), key, "card"))
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: luhn(F.concat(body, d)))
    return F.when(digits.rlike(CARD_PREFIX) & luhn(digits), F.concat(_refilled(value, F.concat(body, F.get(check, F.lit(0)))), rest))


def _phone(value: Column, key: Column | str) -> Column:
    """The country code stays, and so does a zero in brackets after it, which is not dialled from abroad."""
    digits = _digits(value)
    code = F.length(F.regexp_extract(digits, COUNTRY_CODE, 0)) + value.rlike(r"^\+\d{1,3}[ .-]?\(0\)").cast("int")
    kept = F.when(value.startswith("+"), code).otherwise(0)
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), kept), _permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key, "phone")))


def _address(value: Column, key: Column | str) -> Column:
    octet = [F.get(F.split(value, r"\."), F.lit(i)).cast("bigint") for i in range(4)]
    out = _permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65536), F.lit(65536), key, "address")
    return F.concat_ws(".", *[x for half in "ab" for x in (F.shiftright(out.getField(half), 8).cast("string"), F.pmod(out.getField(half), F.lit(256)).cast("string"))])


def _security(value: Column, key: Column | str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99 and serial 0001 to 9999 are issued."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("bigint") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    out = _permute(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key, "security")
    area = out.getField("a") + 1 + (out.getField("a") >= 665).cast("int")
    return F.when(valid, F.format_string("%03d-%02d-%04d", area, F.floor(out.getField("b") / 9999) + 1, F.pmod(out.getField("b"), F.lit(9999)) + 1))


def _date(value: Column, key: Column | str) -> Column:
    """With dots the day comes first, with slashes the month, unless only the other order is a date."""
    out = F.lit(None).cast("string")
    for form, like in (("dd/MM/yyyy", "/"), ("MM/dd/yyyy", "/"), ("dd.MM.yyyy", "."), ("yyyy-MM-dd", "-")):
        number = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("bigint")
        new = _permute(F.floor(number / _DAYS[1]), F.pmod(number, F.lit(_DAYS[1])), F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")
        day = F.date_add(F.lit(_FIRST_DAY).cast("date"), (new.getField("a") * _DAYS[1] + new.getField("b")).cast("int"))
        out = F.when(value.contains(like) & number.between(0, _DAYS[0] * _DAYS[1] - 1), F.date_format(day, form)).otherwise(out)
    return out


def _mail(value: Column, key: Column | str) -> Column:
    """The name's letters and digits change, the domain stays."""
    drawn = F.translate(_digest(key, "mail", F.lower(value)), "0123456789", "ghijklmnop")
    number = F.translate(_digest(key, "mail digits", F.lower(value)), "abcdef", "012345")

    def other(char: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(64)) + 1
        return F.when(char.rlike(r"\d"), F.substring(number, at, F.lit(1))).when(char.rlike(r"\w"), F.substring(drawn, at, F.lit(1))).otherwise(char)

    return F.concat(F.array_join(F.transform(F.split(F.substring_index(value, "@", 1), ""), other), ""), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one found value, or null if the value breaks the rules of its kind.

    A ``key`` given as text shows in query plans and event logs; one in a column does not.
    """
    made = {"mail": _mail, "date": _date, "address": _address, "security": _security, "phone": _phone, "card": _card}
    out = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), made[kind](value, key)).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in the column ``text`` and add ``n_replaced``, the number of values replaced.

    Whole texts are searched. Whatever is not a valid value stays as it is, so a text without personal
    data, an empty one and a null one are unchanged (0 replaced). Keep ``key`` secret and use the same
    for all tables whose records must stay linked; it doesn't show in query plans. A column named ``n_replaced`` is replaced.
    """
    # The date pattern refers back to its own separator; in the joined pattern it is group 1 as well.
    anything = "|".join(f"(?:{p})" for p in PATTERNS.values())
    values = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(F.col(text), F.lit(anything), F.lit(0)))
    pairs = F.transform(F.col("_values"), lambda v: F.struct(v.alias("old"), pseudonym(v, F.col("_secret")).alias("new")))
    fillers = F.concat(F.transform("_pairs", lambda p: F.coalesce(p.getField("new"), p.getField("old"))), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split(F.col(text), anything), fillers, lambda gap, filler: F.concat(gap, filler)), "")
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")
    return (
        docs.withColumns({"_values": values, "_secret": secret.scalar()})
        .withColumn("_pairs", F.when(F.size("_values") > 0, pairs))
        .withColumn(text, F.when(F.col("_pairs").isNotNull(), joined).otherwise(F.col(text)))
        .withColumn("n_replaced", F.when(F.col("_pairs").isNotNull(), F.size(F.filter("_pairs", lambda p: p.getField("new").isNotNull()))).otherwise(0))
        .drop("_values", "_pairs", "_secret")
    )
