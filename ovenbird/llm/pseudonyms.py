"""Format-preserving pseudonyms for personal data, as SQL expressions.

Addresses, phone, card and social-security numbers, dates and secret keys are
found by pattern, validated, and replaced by another valid value of the same
format.  The replacement is a keyed permutation (a Feistel network), so equal
values stay equal in every document and different ones stay different, while
only the key leads back.

Numbers are split in two halves, one below ``a`` and one below ``b``; each
round adds a keyed hash of one half to the other.  Domains are chosen to hold
exactly ``a * b`` values, so every result is valid.  Letters and digits of
addresses and keys are permuted in place, the even positions against the odd.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import unused

ROUNDS = 10

EMAIL = (r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])")
SECRET = (r"(?<=(?i:token|secret|password|api_key|apikey|access_key) ?[=:] ?[\"']?)"
          r"(?:[0-9a-f]{20,128}|[0-9A-F]{20,128})(?![0-9A-Za-z])")
DATE = (r"(?<![\w.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?=T\d|(?![\w-]))"
        r"|(?:(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d"
        r"|(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])/(?:19|20)\d\d)(?![\w-]))")
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?![\w]|\.\d)"
# Country codes have one to three digits, and none begins another.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         rf"|{COUNTRY}(?:[ .-]?\(0\))?(?:(?: (?!{EMAIL}|{DATE}|{SOCIAL}|{ADDRESS})|[.-])?\(?\d\)?){{7,12}})(?![\w-])")
# Cards are looked for in whole runs of numbers, since a number beside a card
# looks like one more group of its digits.  A run ends where other data begins.
NUMBER = r"\d{1,19}+(?:-\d{1,19}+)*+(?![\w-])"
OTHER = "|".join((EMAIL, DATE, SOCIAL, ADDRESS, PHONE))
NUMBERS = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}}){NUMBER}(?: (?!{OTHER}){NUMBER})*+"
FOUND = "|".join((EMAIL, SECRET, DATE, SOCIAL, ADDRESS, PHONE, NUMBERS))

# Usual groups of card digits, which may start at any number of a run, and any
# other grouping, read from the start of what lies between those.
CARD_GROUPS = (r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}",
               r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}")
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
MARKED_CARD = "|".join(rf"{letter}\d+(?:[ -][A-E]?\d+){{{more}}}" for more, letter in enumerate("ABCDE"))

# Days from 1900-01-01 on that dates are permuted within, to 2099-12-31.
DAY_HALVES = (17, 4297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: str, kind: str, turn: Column, value: Column) -> Column:
    """48 bits of a keyed hash."""
    text = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string"), F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).try_cast("long")


def permute(left: Column, right: Column, a: Column | int, b: Column | int, key: str, kind: str) -> Column:
    """A permutation of the pairs ``left < a, right < b``."""
    a, b = (F.lit(m).cast("long") if isinstance(m, int) else m.cast("long") for m in (a, b))

    def turn(halves: Column, k: Column) -> Column:
        return _once((halves["l"] + _keyed(key, kind, k, halves["r"])) % a, lambda moved: F.struct(
            moved.alias("l"), ((halves["r"] + _keyed(key, kind, -k, moved)) % b).alias("r")))

    start = F.struct(left.try_cast("long").alias("l"), right.try_cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def permute_letters(text: Column, letters: int, key: str, kind: str) -> Column:
    """Permute digits among digits and letters among the first ``letters`` of
    their case; other characters stay."""
    def half(chars: Column, odd: Column) -> Column:
        return F.array_join(F.filter(chars, lambda c, i: i % 2 == odd), "")

    def shifted(c: Column, by: Column) -> Column:
        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)
        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", letters))
                .when(c.between("A", "Z"), within("A", letters)).otherwise(c))

    def turn(state: Column, k: Column) -> Column:
        return _once(half(state, (k + 1) % 2), lambda other: F.transform(state, lambda c, i: F.when(
            i % 2 == k % 2, _once(_keyed(key, kind, k * 1000 + i, other), lambda by: shifted(c, by))).otherwise(c)))

    return F.array_join(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.split(text, ""), turn), "")


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    before = lambda i: F.length(F.regexp_replace(F.substr(shape, F.lit(1), i + 1), r"\D", ""))
    return _once(digits, lambda own: F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(own, before(i), F.lit(1))).otherwise(c)), ""))


def _digits(number: Column, size: Column | int) -> Column:
    return F.lpad(number.cast("string"), size, "0")


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits from the right, every second one doubled."""
    def value(c: Column, i: Column) -> Column:
        d = c.try_cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, d: total + d)


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute all numbers of as many digits."""
    size = F.length(digits)
    cut = F.floor(size / 2).cast("int")
    moved = permute(F.substr(digits, F.lit(1), cut), F.substr(digits, cut + 1, size - cut),
                    F.pow(F.lit(10), cut), F.pow(F.lit(10), size - cut), key, kind)
    return _once(moved, lambda m: F.concat(_digits(m["l"], cut), _digits(m["r"], size - cut)))


def _card(found: Column, key: str) -> Column:
    """Another card number with a right check digit; other digit runs stay."""
    def another(digits: Column) -> Column:
        body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = _once(body, lambda b: F.concat(
            b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, refill(found, checked)).otherwise(found)
    return _once(F.regexp_replace(found, r"\D", ""), another)


def _replace_all(text: Column, pattern: str, change: Callable[[Column], Column],
                 between: Callable[[Column], Column] = lambda gap: gap) -> Column:
    """``text`` with every match changed, and what lies between matches too."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    return F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.array(
        between(gap), F.coalesce(m, F.lit(""))))), "")


def _cards(found: Column, key: str) -> Column:
    """A run of numbers with the card numbers in it replaced, in one pass.

    A number that begins a valid card gets a letter before it: A if the card is
    that number alone, B if it takes one more, and so on.  Cards are then read
    from the left, so they don't overlap.
    """
    plain = lambda text: F.regexp_replace(text, "[A-E]", "")

    def marked(ahead: Column) -> Column:
        cards = (F.regexp_extract(ahead, rf"^(?:{groups})(?!\d)", 0) for groups in CARD_GROUPS)
        size = F.coalesce(*(F.when(luhn_sum(F.regexp_replace(card, r"\D", "")) % 10 == 0, F.size(F.split(card, "[ -]")))
                            for card in cards))
        return F.concat(F.coalesce(F.char(size + 64), F.lit("")), F.regexp_extract(ahead, r"^\d+[ -]?", 0))

    numbers = F.regexp_extract_all(found, F.lit(r"(?<!\d)(?=(\d+(?:[ -]\d+){0,4}[ -]?))"), F.lit(1))
    run = F.array(F.array_join(F.transform(numbers, marked), ""))  # an array, so that it is computed once
    replaced = F.transform(run, lambda text: _replace_all(
        text, MARKED_CARD, lambda card: _card(plain(card), key),
        lambda gap: _replace_all(plain(gap), CARD, lambda card: _card(card, key))))[0]
    return F.when(found.rlike(r"^[\d -]+$"), replaced).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays, and a zero in brackets after it."""
    country = F.regexp_extract(found, rf"^(?:{COUNTRY}(?:[ .-]?\(0\))?)?", 0)
    own = F.substr(found, F.length(country) + 1)
    digits = _once(F.regexp_replace(own, r"\D", ""), lambda d: _permute_digits(d, key, "phone"))
    return F.concat(country, refill(own, digits))


def _social(found: Column, key: str) -> Column:
    area, group, serial = (F.split(found, "-")[k].try_cast("int") for k in range(3))
    place = F.when(area > 666, area - 2).otherwise(area - 1)

    def written(moved: Column) -> Column:
        area = F.floor(moved["l"] / 99) + 1
        return F.concat_ws("-", _digits(F.when(area >= 666, area + 1).otherwise(area), 3),
                           _digits(moved["l"] % 99 + 1, 2), _digits(moved["r"] + 1, 4))
    return _once(permute(place * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "social"), written)


def _address(found: Column, key: str) -> Column:
    octets = [F.split(found, r"\.")[k].try_cast("int") for k in range(4)]
    moved = permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65_536, 65_536, key, "address")
    return _once(moved, lambda m: F.concat_ws(
        ".", *(F.floor(m[h] / d).cast("int") % 256 for h in ("l", "r") for d in (256, 1))))


def _date(found: Column, pattern: str, key: str) -> Column:
    day = F.datediff(F.try_to_date(found, pattern), F.lit("1900-01-01").cast("date"))
    a, b = DAY_HALVES
    moved = permute(F.floor(day / b), day % b, a, b, key, "date")
    days = _once(moved, lambda m: (m["l"] * b + m["r"]).cast("int"))
    date = F.date_add(F.lit("1900-01-01").cast("date"), days)
    return F.when(day.between(0, a * b - 1), F.date_format(date, pattern)).otherwise(found)


def _email(found: Column, key: str) -> Column:
    """The last part of the domain stays."""
    stem = F.regexp_extract(found, r"^(.*)\.", 1)
    return F.concat(permute_letters(stem, 26, key, "email"), F.substr(found, F.length(stem) + 1))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of ``FOUND``; an invalid one stays."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(r"^\d{4}-\d\d-\d\d$"), _date(found, "yyyy-MM-dd", key))
            .when(found.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(found, "dd.MM.yyyy", key))
            .when(found.rlike(r"^\d\d/\d\d/\d{4}$"), _date(found, "MM/dd/yyyy", key))
            .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(found, key))
            .when(found.rlike(r"^\d+(\.\d+){3}$"), _address(found, key))
            .when(found.rlike(rf"^(?:{PHONE})$"), _phone(found, key))
            .when(found.rlike(r"^[0-9A-Fa-f]+$") & (F.length(found) >= 20), permute_letters(found, 6, key, "secret"))
            .otherwise(_cards(found, key)))


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``column`` replaced, in place.

    Null texts stay null; texts without matches stay as they are.
    """
    text = F.col(f"`{column}`").cast("string")
    own = [F.col(f"`{c}`") for c in documents.columns]
    found = unused(documents.columns, "found")
    matches = F.transform(found, lambda m: pseudonym(m, key))
    joined = F.array_join(F.flatten(F.zip_with(
        F.split(text, FOUND, -1), matches, lambda gap, m: F.array(gap, F.coalesce(m, F.lit(""))))), "")
    replaced = F.when(F.size(found) > 0, joined).otherwise(text).alias(column)
    return (documents.select(*own, F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)).alias(found))
            .select(*(replaced if c == column else F.col(f"`{c}`") for c in documents.columns)))
