"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, network addresses and
dates are permuted within their own format by a keyed Feistel network: a valid
value becomes another valid value, different values stay different, and equal
values get equal pseudonyms in every document.  Mail addresses and secrets have
no numbering to permute; they become keyed digests.

All work is done by built-in functions; texts without a match are only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table

ROUNDS = 8  # even, so that both halves end where they began

# What to look for.  Numbers must not touch letters, digits or further parts.
OPENS, CLOSES = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
NUMBERS = {
    "card": rf"{OPENS}(?:[2-6]\d{{12,18}}|[2-6]\d{{3}} \d{{4}} \d{{4}} \d{{4}}|[2-6]\d{{3}}-\d{{4}}-\d{{4}}-\d{{4}}){CLOSES}",
    "ssn": rf"{OPENS}(?<!\d-)\d{{3}}-\d{{2}}-\d{{4}}(?!-\d){CLOSES}",
    "date": rf"{OPENS}(?<!\d[-./])(?:\d{{4}}-\d{{2}}-\d{{2}}|\d{{2}}\.\d{{2}}\.\d{{4}}|\d{{2}}/\d{{2}}/\d{{4}})(?![-./]\d)(?:{CLOSES}|(?=T\d{{2}}))",
    "address": rf"{OPENS}(?<!\d\.)\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}(?!\.\d){CLOSES}",
    "phone": rf"{OPENS}(?:\+[1-9](?:(?:[ .-]?\(|\)[ .-]?|[ .-])?\d){{6,14}}|(?:\(\d{{3}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}){CLOSES}",
}
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
# A secret follows its name and a sign, as in settings, JSON and headers.  A plain
# word in that place is text.
SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
SECRET_SIGN = r"[\p{Alnum}_+/=.!@#$%^&*~-]"
SECRET = (
    rf"(?<=[=:\s\"'])(?={SECRET_SIGN}{{16}})"  # true of few words, so the name is looked for last
    rf"(?<={SECRET_NAME}[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?|(?i:bearer)\s{{1,3}})"
    rf"(?![A-Za-z][a-z]*+(?!{SECRET_SIGN}{{2}})){SECRET_SIGN}{{15,}}[\p{{Alnum}}_+/=!$-]"
)
ANY = "|".join([MAIL, SECRET, *NUMBERS.values()])

# Days from 1900-01-01 to 2100-01-01, and two factors of their number.
FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1900-01-01", 150, 487
LATE_LEFT, LATE_RIGHT = 150, 295  # the same for days after the 12th of a month


def _keyed(key: str, kind: str, *values: Column) -> Column:
    """A number below 2^60 that depends on the key, the kind and the values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[v.cast("string") for v in values]), 256)
    return F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")


def permute(key: str, kind: str, left: Column, left_size: Column, right: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs (left, right) with ``0 <= left <
    left_size`` and ``0 <= right < right_size``, as fields ``a`` and ``b``.

    Each round adds a keyed function of one half to the other, modulo its size,
    and swaps them; such a step can always be undone.
    """
    names = ("a", "a_size", "b", "b_size")
    state = F.struct(*[v.cast("long").alias(n) for n, v in zip(names, (left, left_size, right, right_size))])

    def step(s: Column, i: Column) -> Column:
        moved = F.pmod(s["a"] + _keyed(key, kind, i, s["b"], s["a_size"], s["b_size"]), s["a_size"])
        return F.struct(s["b"].alias("a"), s["b_size"].alias("a_size"), moved.alias("b"), s["a_size"].alias("b_size"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, step)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _part(digits: Column, start: Column | int, length: Column | int) -> Column:
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.substr(digits, as_column(start), as_column(length))


def _padded(number: Column, width: Column) -> Column:
    return F.right(F.concat(F.repeat(F.lit("0"), width), number.cast("string")), width)


def _permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute all digit strings of one length (2 to 36 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda width: F.rpad(F.lit("1"), width + 1, F.lit("0"))
    halves = permute(key, kind, F.left(digits, half), size(half), F.right(digits, rest), size(rest))
    return _bound(halves, lambda s: F.concat(_padded(s["a"], half), _padded(s["b"], rest)))


def luhn_sum(digits: Column) -> Column:
    """Weighted digit sum of a card number; it ends in 0 for valid numbers."""

    def weighted(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    from_right = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(from_right, F.lit(0), lambda total, x: total + x)


def _card(key: str, digits: Column) -> Column:
    """Another valid number of the same length and leading digit."""
    inner = _permute_digits(key, "card", _part(digits, 2, F.length(digits) - 2))
    body = F.concat(F.left(digits, F.lit(1)), inner)
    complete = _bound(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, complete)


def _ssn(key: str, digits: Column) -> Column:
    """Areas are 001 to 899 without 666, groups and serials start from 1."""
    area, group, serial = (_part(digits, s, n).cast("int") for s, n in ((1, 3), (4, 2), (6, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    number = area - 1 - (area > 666).cast("int")
    moved = permute(key, "ssn", number * 99 + group - 1, F.lit(898 * 99), serial - 1, F.lit(9999))

    def written(s: Column) -> Column:
        at = F.floor(s["a"] / 99)
        parts = ((at + 1 + (at >= 665).cast("int"), 3), (s["a"] % 99 + 1, 2), (s["b"] + 1, 4))
        return F.concat(*[_padded(value, F.lit(width)) for value, width in parts])

    return F.when(valid, _bound(moved, written))


def _late_date(key: str, digits: Column) -> Column:
    """Another day after the 12th of a month, for dates that only make sense with
    the day first.  Such days are numbered without the others."""
    first = F.lit(FIRST_DAY).cast("date")
    start = lambda month: F.add_months(first, month.cast("int"))
    before = lambda month: F.datediff(start(month), first) - 12 * month  # such days before a month
    date = F.try_to_timestamp(digits, F.lit("ddMMyyyy")).cast("date")
    month = (F.year(date) - 1900) * 12 + F.month(date) - 1
    number = before(month) + F.dayofmonth(date) - 13
    moved = permute(key, "late date", F.floor(number / LATE_RIGHT), F.lit(LATE_LEFT), number % LATE_RIGHT, F.lit(LATE_RIGHT))

    def written(at: Column) -> Column:
        guess = F.floor(at * 2400 / (LATE_LEFT * LATE_RIGHT)).cast("int")  # off by one month at most
        month = guess + F.when(at >= before(guess + 1), 1).when(at < before(guess), -1).otherwise(0)
        return _bound(month, lambda m: F.date_format(F.date_add(start(m), (at - before(m) + 12).cast("int")), "ddMMyyyy"))

    new = _bound(_bound(moved, lambda s: s["a"] * LATE_RIGHT + s["b"]), written)
    return F.when((F.dayofmonth(date) > 12) & number.between(0, LATE_LEFT * LATE_RIGHT - 1), new)


def _date(key: str, found: Column, digits: Column) -> Column:
    """Another day of two centuries, written in the same order."""
    orders = {"-": "yyyyMMdd", ".": "ddMMyyyy", "/": "MMddyyyy"}
    result = F.lit(None).cast("string")
    for sign, order in orders.items():
        day = F.datediff(F.try_to_timestamp(digits, F.lit(order)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = permute(key, "date", F.floor(day / DAYS_RIGHT), F.lit(DAYS_LEFT), day % DAYS_RIGHT, F.lit(DAYS_RIGHT))
        new_day = _bound(moved, lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), (s["a"] * DAYS_RIGHT + s["b"]).cast("int")))
        known = F.contains(found, F.lit(sign)) & day.between(0, DAYS_LEFT * DAYS_RIGHT - 1)
        result = F.when(known, F.date_format(new_day, order)).otherwise(result)
    return F.coalesce(result, F.when(F.contains(found, F.lit("/")), _late_date(key, digits)))


def _address(key: str, found: Column) -> Column:
    """Another address of four numbers up to 255."""
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    pair = lambda i: F.get(octets, F.lit(i)) * 256 + F.get(octets, F.lit(i + 1))
    moved = permute(key, "address", pair(0), F.lit(1 << 16), pair(2), F.lit(1 << 16))
    parts = lambda s: [F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256]
    written = _bound(moved, lambda s: F.concat_ws(".", *[p.cast("string") for p in parts(s)]))
    return F.when(F.forall(octets, lambda x: x < 256), written)


def _refill(found: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``found``, leaving its other signs.
    Null digits give null."""
    seen = lambda i: F.length(F.regexp_replace(F.left(found, i + 1), r"\D", ""))
    sign = lambda c, i: F.when(c.rlike(r"\d"), _part(digits, seen(i), 1)).otherwise(c)
    return F.when(digits.isNotNull(), F.array_join(F.transform(F.split(found, ""), sign), ""))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`ANY`.  What has the form of a number
    or date but is not a valid one stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    # A phone keeps its country code and the digit after it.
    kept = F.when(found.rlike(r"^\+[17]"), 2).when(found.startswith("+"), 3).otherwise(1)
    phone = F.concat(F.left(digits, kept), _permute_digits(key, "phone", _part(digits, kept + 1, F.length(digits) - kept)))
    digest = F.sha2(F.concat_ws("|", F.lit(key), found), 256)
    is_a = lambda kind: found.rlike(f"^(?:{NUMBERS[kind]})$")
    return F.coalesce(
        F.when(found.rlike(f"^(?:{MAIL})$"), F.concat(F.left(digest, F.lit(16)), F.lit("@example.com")))
        .when(is_a("card"), _refill(found, _card(key, digits)))
        .when(is_a("ssn"), _refill(found, _ssn(key, digits)))
        .when(is_a("date"), _refill(found, _date(key, found, digits)))
        .when(is_a("address"), _address(key, found))
        .when(is_a("phone"), _refill(found, phone))
        .otherwise(F.left(F.repeat(digest, F.ceil(F.length(found) / 64).cast("int")), F.length(found))),
        found,
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and
    texts without personal data stay as they are.  Null texts stay null.

    Keep ``key`` secret and the same for all tables whose values should link.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    found = docs.select(row, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    new = F.transform("found", lambda x: pseudonym(x, key))
    joined = F.zip_with(F.split("row.text", ANY, -1), F.array_append(new, F.lit("")), lambda gap, x: F.concat(gap, x))
    text = F.when(F.size("found") > 0, F.array_join(joined, "")).otherwise(F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "change me") -> DataFrame:
    """The whole ``documents`` table with personal data replaced.  Whoever knows the
    key can undo the pseudonyms of numbers: the default is for trials only."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), key)
