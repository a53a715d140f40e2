"""Pseudonyms for personal data that keep its format.

Card-like numbers, phone numbers, social security numbers, IP addresses and dates are replaced by
others of the same form: a Feistel network keyed with a secret permutes all values of a format. It is a
permutation, so different values stay different, and equal values become equal in every document.
What makes a number or date valid survives: a card number still passes its checksum, a calendar date
becomes another calendar date. Long numbers that fail the checksum are no card numbers and stay. E-mail addresses get keyed names; addresses of
one domain keep sharing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.llm.matches import found_in, let
from fidelis.llm.text import fresh_name, text_or_empty

EMAIL = r"[A-Za-z0-9_%+-](?:[A-Za-z0-9._%+-]*[A-Za-z0-9_%+-])?@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9-])"
SLASH_DATE = r"(?<![0-9/])[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?![0-9/])"
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Runs of digits that can hold card numbers, which have these many digits.
LONG_RUN = r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9]){12,}+"
CARD_DIGITS = range(13, 20)
#: Stands on both sides of a card number while a text is searched; no character has this code.
MARK = "\uffff"
CARD = r"\uFFFF[0-9 -]+\uFFFF"
#: How card numbers are usually written. One in groups that fails the checksum is passed over as a whole, so that no part of it is taken for a phone number.
GROUPED = r"(?<![0-9])[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{1,4}|[0-9]{6}[ -][0-9]{4,5})(?![0-9])"
USUAL = rf"[0-9]+|{GROUPED}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}[ -][0-9]{{1,3}}"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|\+[0-9]{8,15}(?![0-9])"
#: In the order in which they are looked for at each place of a text; its card numbers are marked before.
KINDS = {"email": EMAIL, "card": CARD, "address": ADDRESS, "iso_date": ISO_DATE, "slash_date": SLASH_DATE, "social_security": SOCIAL_SECURITY, "no_card": GROUPED, "phone": PHONE}
#: E-mail addresses start at the start of a word or after the last match, the others with a digit or sign:
#: most characters of a text are passed over by these two tests.
ANY = rf"(?:(?<![A-Za-z0-9_%+-])|\G){EMAIL}|(?=[0-9+(\uFFFF])(?:{'|'.join(p for k, p in KINDS.items() if k != 'email')})"

ROUNDS = 8
#: Dates are permuted within three periods, so that those of living people stay plausible: up to 1899, up to
#: May 2100, up to 9999. Each is the day it starts on, counted from the first one, and two factors of its length.
FIRST_DAY = "0001-01-01"
PERIODS = ((0, 745, 931), (693_595, 270, 271), (766_765, 538, 5363))
#: How dates are read and written, in the order in which they are tried.
DATE_FORMS = (("yyyy-M-d", "yyyy-MM-dd"), ("d/M/yyyy", "dd/MM/yyyy"), ("M/d/yyyy", "MM/dd/yyyy"))
#: The month comes first only where the second number can't be one. Permuting again until that holds takes more
#: steps than these once in 10^27 dates.
MONTHS, MOST_STEPS = 12, 144
#: Digits of a phone number that are permuted; those before them tell the country.
PHONE_DIGITS = 10


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, form: Column) -> Column:
    """Permute the pairs (left < left_size, right < right_size), differently for every key and form.

    The halves take turns: each round adds to one half a keyed hash of the other, modulo its size.
    """

    def add(state: Column, i: Column) -> Column:
        own, other, size = F.when(i % 2 == 0, state.a).otherwise(state.b), F.when(i % 2 == 0, state.b).otherwise(state.a), F.when(i % 2 == 0, left_size).otherwise(right_size)
        drawn = F.conv(F.substring(F.sha2(F.concat_ws("|", key, form, i.cast("string"), other.cast("string")), 256), 1, 13), 16, 10).cast("bigint")
        moved = (own + drawn) % size
        return F.struct(F.when(i % 2 == 0, moved).otherwise(state.a).alias("a"), F.when(i % 2 == 0, state.b).otherwise(moved).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b")), add)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("bigint")


def permute_digits(digits: Column, key: Column, form: Column) -> Column:
    """Another string of as many digits (two to 36)."""

    def permuted(d: Column) -> Column:
        half, rest = F.floor(F.length(d) / 2).cast("int"), F.ceil(F.length(d) / 2).cast("int")
        moved = feistel(d.substr(F.lit(1), half).cast("bigint"), d.substr(half + 1, rest).cast("bigint"), _power(half), _power(rest), key, F.concat_ws("|", form, F.length(d).cast("string")))
        return let(moved, lambda m: F.concat(F.lpad(m.a.cast("string"), half, "0"), F.lpad(m.b.cast("string"), rest, "0")))

    return let(digits, permuted)


def luhn_digit(digits: Column) -> Column:
    """The check digit that a card number with these first digits has."""
    places = F.transform(F.split(F.reverse(digits), "", F.lit(-1)), lambda d, i: F.when(i % 2 == 0, F.coalesce(d.try_cast("int"), F.lit(0)) * 2).otherwise(F.coalesce(d.try_cast("int"), F.lit(0))))
    total = F.aggregate(places, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return (10 - total % 10) % 10


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid_cards(text: Column, usual: bool) -> Column:
    """The parts of ``text`` between other characters than digits that pass the checksum, shortest first.

    An unbroken number that is long enough for a card is never joined with the digits beside it.
    """
    of_length = (F.regexp_extract_all(text, F.lit(rf"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{n - 1}}})(?![0-9]))"), F.lit(1)) for n in CARD_DIGITS)
    written = (lambda c: c.rlike(f"^(?:{USUAL})$")) if usual else (lambda c: ~c.rlike(f"[0-9]{{{CARD_DIGITS[0]}}}"))
    valid = lambda c: let(_digits(c), lambda d: luhn_digit(d.substr(F.lit(1), F.length(d) - 1)) == F.right(d, F.lit(1)).cast("int"))
    return F.filter(F.array_distinct(F.concat(*of_length)), lambda c: F.when(written(c), valid(c)).otherwise(False))


def _any_of(cards: Column) -> Column:
    """A pattern of these card numbers where they aren't part of a longer number or an e-mail address."""
    return F.concat(F.lit(r"(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(r")(?![0-9]|[A-Za-z0-9._%+-]*@)(?<!@[A-Za-z0-9.-]{0,99})"))


def mark_cards(text: Column) -> Column:
    """``text`` with :data:`MARK` around its card numbers: those written as usual, then others in what is left."""

    def marked(runs: Column) -> Column:
        return let(_valid_cards(runs, True), lambda usual: put(put(text, usual, f"{MARK}$0{MARK}"), _valid_cards(put(runs, usual, "x"), False), f"{MARK}$0{MARK}"))

    put = lambda t, cards, new: let(cards, lambda c: F.when(F.size(c) > 0, F.regexp_replace(t, _any_of(c), F.lit(new))).otherwise(t))
    runs = F.regexp_replace(F.array_join(found_in(text, LONG_RUN), "x"), f"{ISO_DATE}|{SOCIAL_SECURITY}", "x")
    return let(runs, lambda r: F.when(r != "", marked(r)).otherwise(text))


def _card(digits: Column, key: Column) -> Column:
    """Permute all but the last digit, which becomes the new check digit."""
    moved = lambda d: permute_digits(d.substr(F.lit(1), F.length(d) - 1), key, F.lit("card"))
    return let(let(digits, moved), lambda new: F.concat(new, luhn_digit(new).cast("string")))


def _phone(digits: Column, key: Column) -> Column:
    kept = F.greatest(F.length(digits) - PHONE_DIGITS, F.lit(0))
    return F.concat(digits.substr(F.lit(1), kept), permute_digits(digits.substr(kept + 1, F.lit(PHONE_DIGITS)), key, F.lit("phone")))


def _other_day(day: Column, key: Column) -> Column:
    """Another day of the same period, both counted from :data:`FIRST_DAY`."""
    first, middle, last = (F.struct(*(F.lit(n).cast("bigint").alias(k) for k, n in zip(("start", "a", "b"), p, strict=True))) for p in PERIODS)
    period = F.when(day < PERIODS[1][0], first).when(day < PERIODS[2][0], middle).otherwise(last)
    moved = lambda p: feistel(F.floor((day - p.start) / p.b), (day - p.start) % p.b, p.a, p.b, key, F.lit("date"))
    return let(period, lambda p: let(moved(p), lambda m: p.start + m.a * p.b + m.b))


def _date(found: Column, key: Column) -> Column:
    """Another day in the same form; text that is no day of the calendar stays."""
    date = lambda day: F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def written(read: str, write: str) -> Column:
        new = lambda day: _other_day(day, key)
        if read.startswith("M"):
            new = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), _other_day(day, key), lambda d, _: F.when(F.dayofmonth(date(d)) > MONTHS, d).otherwise(_other_day(d, key)))
        day = F.datediff(F.try_to_date(found, read), F.lit(FIRST_DAY).cast("date")).cast("bigint")
        return let(day, lambda d: F.when(d >= 0, let(new(d), lambda n: F.date_format(date(n), write))))

    padded = F.coalesce(*(written(read, write) for read, write in DATE_FORMS), found)
    short = found.rlike("(?<![0-9])[0-9](?![0-9])")
    return let(padded, lambda p: F.when(short, F.regexp_replace(p, "(?<![0-9])0(?=[0-9](?![0-9]))", "")).otherwise(p))


def _address(found: Column, key: Column) -> Column:
    def moved(parts: Column) -> Column:
        part = lambda i: F.get(parts, F.lit(i)).cast("bigint")
        new = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, F.lit("address"))
        return let(new, lambda m: F.concat_ws(".", *(x.cast("bigint").cast("string") for x in (F.floor(m.a / 256), m.a % 256, F.floor(m.b / 256), m.b % 256))))

    return let(F.split(found, r"\."), moved)


def _email(found: Column, key: Column) -> Column:
    name = lambda part, n: F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), part), 256), 1, n)
    lower = F.lower(found)
    return F.concat(F.lit("u"), name(lower, 16), F.lit("@d"), name(F.substring_index(lower, "@", -1), 10), F.lit(".example"))


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("text"))

    def add(state: Column, character: Column) -> Column:
        is_digit = character.rlike("^[0-9]$")
        new = F.when(is_digit, digits.substr(state.used + 1, F.lit(1))).otherwise(character)
        return F.struct((state.used + is_digit.cast("int")).alias("used"), F.concat(state.text, new).alias("text"))

    return F.aggregate(F.split(found, "", F.lit(-1)), start, add).text


def pseudonym(found: Column, key: Column) -> Column:
    """What replaces one match of :data:`ANY`."""
    digits = _digits(found)
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(whole(ADDRESS), _address(found, key))
        .when(whole(f"{ISO_DATE}|{SLASH_DATE}"), _date(found, key))
        .when(whole(SOCIAL_SECURITY), let(permute_digits(digits, key, F.lit("social")), lambda d: _refill(found, d)))
        .when(whole(CARD), let(_card(digits, key), lambda d: _refill(F.replace(found, F.lit(MARK), F.lit("")), d)))
        .when(whole(GROUPED), found)
        .otherwise(let(_phone(digits, key), lambda d: _refill(found, d)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_found") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and how many were found in column ``count``.

    Null texts stay null and have 0. ``key`` is the secret: the same key gives the same pseudonyms, so
    keep it out of logs and use one for all tables that should stay linked. All other columns stay.
    """
    secret, taken = F.lit(key), [*docs.columns, text, count]
    marked, found = fresh_name(taken, "marked"), fresh_name(taken, "found")
    replaced = let(
        F.transform(found, lambda m: pseudonym(m, secret)),
        lambda new: F.array_join(F.zip_with(F.split(marked, ANY, -1), new, lambda gap, n: F.concat(gap, F.coalesce(n, F.lit("")))), ""),
    )
    located = docs.withColumn(marked, mark_cards(text_or_empty(text))).withColumn(found, found_in(F.col(marked), ANY))
    personal = F.filter(found, lambda m: ~m.rlike(f"^{GROUPED}$"))
    return located.withColumns({count: F.size(personal).cast("bigint"), text: F.when(F.size(found) > 0, replaced).otherwise(F.col(text))}).drop(marked, found)
