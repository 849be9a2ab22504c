"""Pseudonyms for personal data that keep the format of each value.

E-mail addresses, card numbers, telephone numbers, IPv4 addresses and dates are found
by pattern and checked (Luhn digit and issuer, number ranges, calendar). A Feistel
network, keyed by a secret, then permutes each value within the values of its format:
a card number becomes another valid card number, a date another date. The same value
always becomes the same pseudonym, so it stays linked across documents, and two values
never become one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaweave.llm.matches import found, replace_matches

ROUNDS = 8

#: A domain has at most 127 labels.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
#: Issuer prefixes of 16-digit cards: 4, 51-55, 2221-2720, 6011, 65 and 3528-3589.
CARD = (r"(?<![0-9])(?:4[0-9]{3}|5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720|6011|65[0-9]{2}"
        r"|35(?:2[89]|[3-8][0-9]))(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?![0-9])")
#: 15-digit cards start with 34 or 37.
SHORT_CARD = r"(?<![0-9])3[47][0-9]{2}(?:[0-9]{11}| [0-9]{6} [0-9]{5}|-[0-9]{6}-[0-9]{5})(?![0-9])"
#: North American numbers: with the country code 1, or as area code, exchange and line set apart.
PHONE = (r"(?:(?<![0-9+])(?:\+?1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}|\([2-9][0-9]{2}\)[ .-]?[2-9][0-9]{2}[ .-][0-9]{4})"
         r"|(?<![0-9+./-])[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4})(?![0-9])")
#: A plus sign, another country code and 8 to 15 digits in all.
FOREIGN_PHONE = r"(?<![0-9+])\+[2-9](?:[ .()-]{0,2}[0-9]){7,14}(?![0-9])"
#: Country codes of one and two digits; all others have three.
SHORT_COUNTRY_CODES = "^(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
DAY_FIRST_DATE = r"(?<![0-9./-])(?:0[1-9]|[12][0-9]|3[01])([./-])(?:0[1-9]|1[0-2])\1(?:19|20)[0-9]{2}(?![0-9-])"
#: The days from 1900-01-01 to 2099-12-31 are 17 x 4297.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def _noise(key: str, label: str, turn: int, value: Column) -> Column:
    """60 keyed pseudo-random bits for one round."""
    digest = F.sha2(F.concat(F.lit(f"{key}|{label}|{turn}|"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permute(value: Column, halves: tuple[int | Column, int | Column], key: str, label: str) -> Column:
    """Permute the whole numbers below ``halves[0] * halves[1]``; each round shifts one half
    by an amount that the other half decides."""
    def turn(k: int) -> Callable[[Column], Column]:
        def shift(state: Column) -> Column:
            high, low = state["high"], state["low"]
            if k % 2:
                low = F.pmod(low + _noise(key, label, k, high) % halves[1], F.lit(halves[1]))
            else:
                high = F.pmod(high + _noise(key, label, k, low) % halves[0], F.lit(halves[0]))
            return F.struct(high.alias("high"), low.alias("low"))
        return shift

    state = F.array(F.struct(F.floor(value / halves[1]).alias("high"), (value % halves[1]).alias("low")))
    for k in range(ROUNDS):
        # A one-element array holds each round's result, so that it is computed once.
        state = F.transform(state, turn(k))
    return F.element_at(F.transform(state, lambda s: s["high"] * halves[1] + s["low"]), 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _in_layout(layout: Column, digits: Column) -> Column:
    """The digits written over those of the layout, whose other characters stay."""
    step = lambda state, char: F.when(
        char.rlike("[0-9]"), F.struct(F.concat(state["text"], F.substring(digits, state["next"], F.lit(1))).alias("text"),
                                      (state["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(state["text"], char).alias("text"), state["next"].alias("next")))
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step,
                       lambda state: state["text"])


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of up to 16 digits: every other digit counts twice, less 9 if above 9."""
    digits = F.lpad(digits, 16, "0")
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + F.when(
        at % 2 == 1, F.substring(digits, at, F.lit(1)).cast("int") * 2
        - F.when(F.substring(digits, at, F.lit(1)) > "4", 9).otherwise(0)
    ).otherwise(F.substring(digits, at, F.lit(1)).cast("int")))


def card_pseudonym(value: Column, key: str, size: int = 16) -> Column:
    """Keeps the four issuer digits, permutes those after them and sets the check digit."""
    digits, free = _digits(value), size - 5
    inner = permute(F.substring(digits, 5, free).cast("bigint"), (10 ** 5, 10 ** (free - 5)), key, "card")
    body = F.concat(F.substring(digits, 1, 4), _padded(inner, free))
    check = F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.when(_luhn_sum(digits) % 10 == 0, _in_layout(value, F.concat(body, check.cast("string")))).otherwise(value)


def short_card_pseudonym(value: Column, key: str) -> Column:
    return card_pseudonym(value, key, 15)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Keeps the country code, if there is one, and the punctuation.

    Area code and exchange start with 2 to 9 in a valid number; what does so before does so after.
    """
    digits = _digits(value)
    part = lambda at, size: F.substring(F.right(digits, F.lit(10)), at, size).cast("bigint")

    def new(n: Column) -> Column:
        least = [F.when(n[k] >= 200, 200).otherwise(0) for k in ("area", "exchange")]
        area, exchange = [F.when(n[k] >= 200, 800).otherwise(200) for k in ("area", "exchange")]
        number = ((n["area"] - least[0]) * exchange + n["exchange"] - least[1]) * 10 ** 4 + n["line"]
        moved = F.array(permute(number, (area * 100, exchange * 100), key, "phone"))
        return F.element_at(F.transform(moved, lambda m: F.concat(
            _padded(F.floor(m / (exchange * 10 ** 4)) + least[0], 3), _padded(F.floor(m / 10 ** 4) % exchange + least[1], 3), _padded(m % 10 ** 4, 4))), 1)

    parts = F.array(F.struct(part(1, 3).alias("area"), part(4, 3).alias("exchange"), part(7, 4).alias("line")))
    country = F.when(F.length(digits) > 10, "1").otherwise("")
    return _in_layout(value, F.concat(country, F.element_at(F.transform(parts, new), 1)))


def foreign_phone_pseudonym(value: Column, key: str) -> Column:
    """Keeps the country code, the length and the punctuation; a number that starts with no 0 gets none."""
    digits = _digits(value)
    code = F.regexp_extract(digits, SHORT_COUNTRY_CODES, 0)
    code = F.when(code == "", F.substring(digits, 1, 3)).otherwise(code)

    def new(n: Column) -> Column:
        size = F.length(n["digits"]) - F.length(n["code"])
        number = F.right(n["digits"], size)
        low = F.floor(size / 2)
        power = lambda k: F.pow(F.lit(10.0), k).cast("bigint")
        least = F.when(number.startswith("0"), 0).otherwise(power(size - 1))
        halves = (F.when(number.startswith("0"), 1).otherwise(9) * power(size - 1 - low), power(low))
        moved = permute(number.cast("bigint") - least, halves, key, "foreign phone") + least
        return F.concat(n["code"], F.lpad(moved.cast("string"), size, F.lit("0")))

    return _in_layout(value, F.element_at(F.transform(F.array(F.struct(digits.alias("digits"), code.alias("code"))), new), 1))


def address_pseudonym(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))
    new = F.array(permute(number, (2 ** 16, 2 ** 16), key, "address"))
    return F.element_at(F.transform(new, lambda n: F.concat_ws(
        ".", *(F.shiftright(n, shift).bitwiseAND(F.lit(255)) for shift in (24, 16, 8, 0)))), 1)


def date_pseudonym(value: Column, key: str, layout: str = "yyyyMMdd") -> Column:
    """A date of the years 1900 to 2099; text that names no day of the calendar stays. One day in two layouts stays one day."""
    day = F.try_to_date(_digits(value), layout)
    number = permute(F.date_diff(day, F.lit(FIRST_DAY).cast("date")), DAY_HALVES, key, "date")
    new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int")), layout)
    return F.when(day.isNull(), value).otherwise(_in_layout(value, new))


def day_first_date_pseudonym(value: Column, key: str) -> Column:
    return date_pseudonym(value, key, "ddMMyyyy")


def email_pseudonym(value: Column, key: str) -> Column:
    """Permutes the name before the ``@``: letters become letters and digits digits; the domain stays.

    The name's two halves take turns: each character of one moves within its alphabet by an
    amount that the other half decides.
    """
    name = F.substring_index(value, "@", 1)
    cut = F.floor(F.length(name) / 2).cast("int")

    def shifted(half: Column, other: Column, turn: int) -> Column:
        noise = F.sha2(F.concat(F.lit(f"{key}|email|{turn}|"), F.length(name).cast("string"), F.lit("|"), other), 256)

        def char(c: Column, at: Column) -> Column:
            amount = F.conv(F.substring(noise, F.pmod(at, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)
            move = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + amount, F.lit(size)))
            return (F.when(c.between("a", "z"), move(97, 26)).when(c.between("A", "Z"), move(65, 26))
                    .when(c.between("0", "9"), move(48, 10)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), char), "")

    first = lambda k: lambda s: F.struct(shifted(s["a"], s["b"], k).alias("a"), s["b"].alias("b"))
    second = lambda k: lambda s: F.struct(s["a"].alias("a"), shifted(s["b"], s["a"], k).alias("b"))
    state = F.array(F.struct(F.substring(name, F.lit(1), cut).alias("a"), F.substring(name, cut + 1, F.length(name)).alias("b")))
    for k in range(0, ROUNDS, 2):
        state = F.transform(state, first(k))
        state = F.transform(state, second(k + 1))
    return F.concat(F.element_at(F.transform(state, lambda s: F.concat(s["a"], s["b"])), 1),
                    F.substring(value, F.length(name) + 1, F.length(value)))


#: Kinds in the order in which they are exchanged.
KINDS = (("email", EMAIL, email_pseudonym), ("card", CARD, card_pseudonym), ("short card", SHORT_CARD, short_card_pseudonym),
         ("phone", PHONE, phone_pseudonym), ("foreign phone", FOREIGN_PHONE, foreign_phone_pseudonym), ("address", ADDRESS, address_pseudonym),
         ("date", DATE, date_pseudonym), ("day-first date", DAY_FIRST_DATE, day_first_date_pseudonym))


def _keyed(pseudonym: Callable[[Column, str], Column], key: str) -> Callable[[Column], Column]:
    return lambda value: pseudonym(value, key)


def pseudonymise(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Exchange the personal data in a text column and leave everything else as it is.

    All other columns are kept. A null or empty text stays so, and a text without personal data
    stays the same; equal texts stay equal.
    """
    for _, pattern, pseudonym in KINDS:
        text = F.col(text_column)
        new = F.transform(found(text, pattern), _keyed(pseudonym, key))
        documents = documents.withColumn(text_column, replace_matches(text, pattern, new))
    return documents
