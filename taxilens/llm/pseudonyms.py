"""Personal numbers and dates replaced by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format: card and account
numbers, telephone and social security numbers, network addresses, calendar
dates in digits or words, and the names in mail addresses. Each value maps to one other value of
its format, so equal values stay linked across documents, different ones never
merge, and the text keeps its form. Numbers are validated first: card and
account numbers need a right check digit and keep one. What only looks like a
format stays, such as 30 February, a time stamp or a version number.

Everything is a column expression; the network runs on found values only.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.tables import documents

#: Month names as texts write them, twelve for each language or short form.
MONTHS = (
    "January February March April May June July August September October November December "
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec "
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
#: Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{names})\d\d(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNT_LENGTHS.items())
_MONTH = f"(?:{'|'.join(sorted(set(MONTHS), key=lambda name: (-len(name), name)))})"
_YEAR = r"(?:19|20)\d\d(?!\d)"
#: Country codes of telephone numbers.
_CODE = r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind looks like. Where several fit, the first one counts.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": rf"(?<![\d.])(?<![vV])(?<![vV]\.)(?<![vV]ersion\x20)(?<![rR]elease\x20)(?:{_BYTE}\.){{3}}{_BYTE}(?!\d|\.\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "dotted_date": r"(?<![\d.])[0-3]\d\.[01]\d\.(?:19|20)\d\d(?!\d|\.\d)",
    "short_dotted_date": r"(?<![\d.])[0-3]?\d\.[01]?\d\.(?:19|20)\d\d(?!\d|\.\d)",
    "month_first_date": r"(?<![\d/])(?:0?[1-9]|1[0-2])/[0-3]?\d/(?:19|20)\d\d(?![\d/])",
    "day_first_date": r"(?<![\d/])[0-3]?\d/(?:0?[1-9]|1[0-2])/(?:19|20)\d\d(?![\d/])",
    "worded_date": (
        rf"(?<!\d)[0-3]?\d(?:st|nd|rd|th|er|\.)?\x20(?:of\x20|de\x20)?{_MONTH}[.,]?\x20(?:del?\x20)?{_YEAR}"
        rf"|(?<![A-Za-z])(?=[A-Z]){_MONTH}\.?\x20[0-3]?\d(?:st|nd|rd|th)?,?\x20{_YEAR}"
    ),
    "account": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNT})(?![A-Za-z0-9])",
    "phone": r"(?:\+\d{1,3}[\x20.-]?)?(?<!\d)(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?!\d)",
    "foreign_phone": (
        r"(?<![\w+])(?:\+[1-9]|00[1-9]\d{0,2}[\x20./-](?=\(?\d))(?:[\x20./()-]{0,2}\d){7,14}(?!\d)"
    ),
    "area_phone": r"(?<![\d.,/+-])0[1-9](?:(?:[\x20.-]\d\d){4}|\d{0,3}[\x20/-]\d{5,8})(?![\d/-])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "card": (
        r"(?<!\d)(?=[2-6])(?:\d{4}[\x20-]\d{4}[\x20-]\d{4}[\x20-]\d{4}(?:[\x20-]\d{3})?"
        r"|\d{4}[\x20-]\d{6}[\x20-]\d{4,5}|\d{13,19})(?!\d)"
    ),
}
#: Every kind but mail addresses begins with one of these characters, so a search tries the patterns only there.
NUMBER_START = r"(?=[\d+(A-Z])"
NUMBERS = f"{NUMBER_START}(?:{'|'.join(own for kind, own in PATTERNS.items() if kind != 'mail')})"
MAIL_OR_NUMBERS = f"{PATTERNS['mail']}|{NUMBERS}"
DATE_FORMATS = {
    "date": "yyyy-MM-dd", "dotted_date": "dd.MM.yyyy", "short_dotted_date": "d.M.yyyy",
    "month_first_date": "M/d/yyyy", "day_first_date": "d/M/yyyy",
}
#: Dates are permuted among the 250 * 292 days from here on, up to 2099.
FIRST_DAY, DAY_PARTS = "1900-01-01", (250, 292)
ROUNDS = 8
#: Session setting that holds the secret key of the pseudonyms.
KEY_SETTING = "taxilens.pseudonym.key"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], tweak: Column, key: str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs ``(left, right)`` below ``sizes``, another one for each ``tweak``."""
    state = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def mask(number: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, turn, number).cast("binary"), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def step(now: Column, turn: Column) -> Column:
        left = F.pmod(now["left"] + mask(now["right"], turn, sizes[0]), sizes[0])
        return F.struct(left.alias("left"), now["right"].alias("right"))

    def other(now: Column, turn: Column) -> Column:
        right = F.pmod(now["right"] + mask(now["left"], turn, sizes[1]), sizes[1])
        return F.struct(now["left"].alias("left"), right.alias("right"))

    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    mixed = F.aggregate(turns, state, lambda now, turn: F.when(turn % 2 == 1, step(now, turn)).otherwise(other(now, turn)))
    return mixed["left"], mixed["right"]


def permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """Another string of as many digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    sizes = tuple(F.pow(F.lit(10.0), part).cast("long") for part in (half, size - half))
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size)
    first, second = permuted(left, right, sizes, F.concat(F.lit(kind), size), key)
    return F.concat(F.lpad(first.cast("string"), half, F.lit("0")), F.lpad(second.cast("string"), size - half, F.lit("0")))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a number without its check digit."""
    reverse = F.split(F.reverse(digits), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced one by one from ``digits``; all else stays."""
    rank = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
    fill = lambda new: lambda c, i: F.when(c.rlike(r"\d"), F.substring(new, rank(i), F.lit(1))).otherwise(c)
    return once(digits, lambda new: F.array_join(F.transform(F.split(found, ""), fill(new)), ""))


def moved_day(date: Column, key: str) -> Column:
    """Another day for each one; NULL for days outside the permuted range."""
    first, second = DAY_PARTS
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    left, right = permuted(F.floor(day / second), day % second, (F.lit(first), F.lit(second)), F.lit("date"), key)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (left * second + right).cast("int"))
    return F.when((day >= 0) & (day < first * second), moved)


def moved_worded_date(found: Column, key: str) -> Column:
    """A date with a month's name, moved to another day; the name stays in its language."""
    place = F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(found, _MONTH, 0)).cast("int") - 1
    day = F.regexp_extract(found, r"^\D*(\d+)", 1)
    date = F.try_to_timestamp(F.concat_ws("-", F.right(found, F.lit(4)), place % 12 + 1, day), F.lit("yyyy-M-d"))

    def write(moved: Column) -> Column:
        name = F.get(F.array(*map(F.lit, MONTHS)), place - place % 12 + F.month(moved) - 1)
        changed = F.regexp_replace(found, F.lit(r"\d{4}$"), F.year(moved).cast("string"))
        changed = F.regexp_replace(changed, F.lit(r"^(\D*)\d+"), F.concat(F.lit("$1"), F.day(moved).cast("string")))
        return F.coalesce(F.regexp_replace(changed, F.lit(_MONTH), name), found)

    return once(moved_day(date.cast("date"), key), write)


def account_check(country: Column, rest: Column) -> Column:
    """The right check number (2 to 98) of an account number."""
    value = lambda c: F.conv(c, 36, 10).cast("int")
    add = lambda total, c: (total * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return 98 - F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), add)


def moved_account(found: Column, key: str) -> Column:
    """An account number of the same country with other digits; one with a wrong check number stays."""
    plain = F.replace(found, F.lit(" "))
    country, check, rest = F.left(plain, F.lit(2)), F.substring(plain, 3, 2).cast("int"), F.substring(plain, 5, 40)
    digits = F.regexp_replace(rest, r"\D", "")

    def write(moved: Column) -> Column:
        new = account_check(country, refilled(rest, moved))
        return refilled(found, F.concat(F.lpad(new.cast("string"), 2, "0"), moved))

    valid = (F.length(digits) > 1) & (check == account_check(country, rest))
    return F.when(valid, once(permuted_digits(digits, "account", key), write)).otherwise(found)


def moved_card(found: Column, digits: Column, key: str) -> Column:
    """A card number of the same issuer group (first digit) with a right check digit; one with a wrong digit stays."""
    check_digit = lambda payload: F.pmod(-check_sum(payload), F.lit(10)).cast("string")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    moved = F.concat(F.left(digits, F.lit(1)), permuted_digits(F.substring(payload, 2, 20), "card", key))
    write = lambda new: refilled(found, F.concat(new, check_digit(new)))
    return F.when(F.right(digits, F.lit(1)) == check_digit(payload), once(moved, write)).otherwise(found)


def moved_social(digits: Column, key: str) -> Column:
    """Another social security number among those that can be issued: areas 001 to 899 without 666, no part all zeros."""
    area, rest = F.left(digits, F.lit(3)).cast("int"), F.substring(digits, 6, 4).cast("int") - 1
    group = F.substring(digits, 4, 2).cast("int") - 1
    left, right = permuted(
        area - F.when(area > 666, 2).otherwise(1), group * 9999 + rest, (F.lit(898), F.lit(99 * 9999)), F.lit("social"), key
    )
    parts = ((left + F.when(left > 664, 2).otherwise(1), 3), (F.floor(right / 9999) + 1, 2), (right % 9999 + 1, 4))
    return F.concat(*(F.lpad(part.cast("string"), size, "0") for part, size in parts))


def pseudonym(kind: str, found: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    digits = F.regexp_replace(found, r"\D", "")
    if kind == "mail":
        name = F.sha2(F.concat(F.lit(key), F.lower(found)).cast("binary"), 256)
        return F.concat(F.lit("u"), F.substring(name, 1, 12), F.lit("@"), F.substring_index(found, "@", -1))
    if kind == "address":
        parts = F.split(found, r"\.")
        pair = lambda i: F.get(parts, F.lit(i)).cast("int") * 256 + F.get(parts, F.lit(i + 1)).cast("int")
        sizes = (F.lit(65536), F.lit(65536))
        halves = permuted(pair(0), pair(2), sizes, F.lit(kind), key)
        return F.concat_ws(".", *(part for half in halves for part in (F.floor(half / 256), half % 256)))
    if kind in DATE_FORMATS:
        moved = moved_day(F.try_to_timestamp(found, F.lit(DATE_FORMATS[kind])).cast("date"), key)
        return F.coalesce(F.date_format(moved, DATE_FORMATS[kind]), found)
    if kind == "worded_date":
        return moved_worded_date(found, key)
    if kind == "account":
        return moved_account(found, key)
    if kind in ("phone", "foreign_phone", "area_phone"):
        code = F.regexp_extract(found, r"^\+\d{1,3}[\x20.-]?(?=\(?\d{3})" if kind == "phone" else f"^{_CODE}", 0)
        local = F.substring(found, F.length(code) + 1, F.length(found))
        return F.concat(code, refilled(local, permuted_digits(F.regexp_replace(local, r"\D", ""), "phone", key)))
    if kind == "card":
        return moved_card(found, digits, key)
    return refilled(found, moved_social(digits, key))


def personal_values(text: Column) -> Column:
    """All values of the known formats in ``text``, in their order; only texts with an @ are searched for mail addresses."""
    found = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit("@")), found(MAIL_OR_NUMBERS)).otherwise(found(NUMBERS))


def replace_matches(text: Column, pattern: str, changed: Column) -> Column:
    """``text`` with its matches replaced by the values in ``changed``."""
    parts = F.zip_with(F.split(text, pattern, -1), changed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.when(F.size(changed) > 0, F.array_join(parts, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values of ``text`` replaced, and ``n_replaced``, their number.

    Without the ``key`` nobody can tell the values from their pseudonyms, so an
    empty one is refused. A NULL text stays NULL with 0 values. An empty table
    gives no rows. A column named ``n_replaced`` is replaced, all others are
    kept, whatever their names.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def change(found: Column) -> Column:
        changed = found
        for kind, own in reversed(PATTERNS.items()):
            whole = f"^(?:{own})$"
            changed = F.when(found.rlike(whole), pseudonym(kind, found, key)).otherwise(changed)
        return changed

    values = F.transform(
        personal_values(F.col("text")), lambda found: F.struct(found.alias("old"), change(found).alias("new"))
    )
    found = docs.select(F.struct(*docs.columns).alias("row"), values.alias("values"))
    replaced = F.size(F.filter("values", lambda value: value["old"] != value["new"]))
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": replace_matches(F.col("row.text"), MAIL_OR_NUMBERS, F.col("values.new")),
        "n_replaced": F.greatest(F.coalesce(replaced, F.lit(0)), F.lit(0)).cast("long"),
    }
    return found.select(*(column.alias(name) for name, column in columns.items()))


def run_pseudonymise(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms.

    Without a key in the session, a random one is drawn and forgotten: values
    stay linked within this result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or token_hex(32)
    return pseudonymise(documents(spark, folder), key).select("doc_id", "n_replaced", "text")
