"""Format-preserving pseudonyms for personal data in texts.

Each value is a row of digits, each with its own radix: a phone number's digits have radix 10,
an address's octets 256, a date is its day within 400 years. A keyed Feistel network permutes
such rows among themselves. The pseudonym has the value's format and passes its checks, and
equal values have equal pseudonyms in every document and notation, so records stay linked. Without
the key nobody can tell the value. Everything is an expression of Spark SQL.

The key is part of these expressions. Who may read the session's query plans or event logs can read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for; a value must then pass the checks of its kind.
DATE = r"(?<![\d./-])(?:(?:18|19|20|21)\d\d-\d\d-\d\d|(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.)(?:18|19|20|21)\d\d)(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
INTERNATIONAL = r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
NATIONAL = r"(?<![\w+])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?!\d)"
NAMED_PHONE = r"(?i:(?<![a-z])(?:phone|tel|mobile|cell|fax)[.:]{0,2} {0,2})\d{10}(?!\d)"
BANK_ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9_][\w.%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ACCESS_KEY = r"(?<!\w)A[KS]IA[0-9A-Z]{16}(?!\w)"
# Prose has these words before colons too, so what follows one must be quoted or hold a digit.
SECRET = (
    r"(?i:(?<![a-z])(?:password|passwd|token|secret|api_?key)"
    r"(?: {0,3}= {0,3}[\"']?[\w+/.-]{7,}| {0,3}[=:] {0,3}(?:[\"'][\w+/.-]{3,}|(?=[\w+/.-]*\d)[\w+/.-]{5,}))[\w+/])"
)
ANY = "|".join((DATE, EMAIL, ADDRESS, SOCIAL, PHONE, INTERNATIONAL, NATIONAL, NAMED_PHONE, BANK_ACCOUNT, CARD, ACCESS_KEY, SECRET))
COUNTRY = r"^(?:\+\d{1,3}(?=\D)|\+1(?=\d{10}$))?"
VALID_SOCIAL = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$"

#: Days from 1800 to 2199, as 189 times 773.
EPOCH, DAY_RADICES = "1800-01-01", (189, 773)
#: A valid value is found long before so many steps: at least two in five are valid.
MOST_STEPS = 60


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Permute a row of digits among all rows with these radices.

    A round shifts each digit of one half by a keyed hash of the other half; the halves take turns.
    """

    def all_rounds(given: Column) -> Column:
        def one_round(row: Column, number: Column) -> Column:
            turn = lambda i: (i < given["half"]) == (number % 2 == 0)
            others = F.array_join(F.filter(row, lambda _, i: ~turn(i)).cast("array<string>"), ",")
            digest = F.sha2(F.concat_ws("|", key, number.cast("string"), F.size(row).cast("string"), others), 256)
            shifted = lambda hashed: F.transform(
                row,
                lambda d, i: F.when(turn(i), F.pmod(d + F.pmod(F.xxhash64(hashed, i), given["radices"][i]), given["radices"][i])).otherwise(d),
            )
            return _let(digest, shifted)

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), given["digits"], one_round)

    # Computed once, not for every digit, so the time grows with the length of the row and not with its square.
    return _let(F.struct(digits.alias("digits"), radices.alias("radices"), F.floor(F.size(digits) / 2).alias("half")), all_rounds)


def _permute_characters(text: Column, key: Column) -> Column:
    """Digits stay digits and letters stay letters of their case; everything else stays as it is.

    Hexadecimal strings stay hexadecimal.
    """
    letters = F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)
    codes = F.transform(F.split(text, "(?!^)(?!$)"), lambda c: F.ascii(c).cast("long"))
    first = lambda c: F.when(c.between(48, 57), 48).when(c.between(97, 122), 97).when(c.between(65, 90), 65).otherwise(c)

    def write(read: Column) -> Column:
        codes = read["codes"]
        radix = lambda c: F.when(c.between(48, 57), 10).when(c.between(97, 122) | c.between(65, 90), read["letters"]).otherwise(1).cast("long")
        row = permute(F.transform(codes, lambda c: c - first(c)), F.transform(codes, radix), key)
        return F.array_join(F.zip_with(row, codes, lambda d, c: F.char(d + first(c))), "")

    return F.when(F.length(text) > 0, _let(F.struct(codes.alias("codes"), letters.alias("letters")), write)).otherwise(text)


def _luhn_sum(number: Column) -> Column:
    """Luhn sum of a number's digits, the last of them counted once."""
    digits = F.reverse(F.transform(F.split(F.regexp_replace(number, r"\D", ""), "(?!^)(?!$)"), lambda d: d.cast("int")))
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, d: a + d)


def _within(value: Column, characters: str, write) -> Column:
    """``value`` with its ``characters`` (a class) rewritten as one word, and all others where they were.

    A value thus has one pseudonym, however it is grouped or punctuated.
    """
    inner = F.split(write(F.regexp_replace(value, f"[^{characters}]", "")), "(?!^)(?!$)")
    return F.array_join(F.zip_with(F.split(value, f"[{characters}]", -1), inner, lambda b, c: F.concat(b, F.coalesce(c, F.lit("")))), "")


def _until(start: Column, another, valid) -> Column:
    """``start`` permuted until it is valid; as ``start`` is valid itself, no two values meet in one pseudonym."""
    steps = F.sequence(F.lit(0), F.lit(MOST_STEPS))
    return F.aggregate(steps, start, lambda v, step: F.when((step > 0) & valid(v), v).otherwise(another(v)))


def _digits(number: Column, key: Column) -> Column:
    return _within(number, "0-9", lambda digits: _permute_characters(digits, key))


def _social(number: Column, key: Column) -> Column:
    return _within(number, "0-9", lambda digits: _until(digits, lambda d: _permute_characters(d, key), lambda d: d.rlike(VALID_SOCIAL)))


def _card(number: Column, key: Column) -> Column:
    """The first digit stays, the last makes the new number pass the Luhn check again."""

    def write(digits: Column) -> Column:
        start = F.concat(F.substring(digits, 1, 1), _permute_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
        return _let(start, lambda s: F.concat(s, F.pmod(-_luhn_sum(F.concat(s, F.lit("0"))), F.lit(10)).cast("string")))

    return _within(number, "0-9", write)


def _account_rest(account: Column) -> Column:
    """Remainder by 97 of a bank account number without spaces, its first four characters read last and letters as 10 to 35."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    codes = F.transform(F.split(moved, "(?!^)(?!$)"), lambda c: F.ascii(c))
    return F.aggregate(codes, F.lit(0), lambda r, c: F.when(c < 58, r * 10 + c - 48).otherwise(r * 100 + c - 55) % 97)


def _bank_account(account: Column, key: Column) -> Column:
    """The country stays, and new check digits fit the new number."""

    def write(given: Column) -> Column:
        country, rest = F.substring(given, 1, 2), _permute_characters(F.substring(given, F.lit(5), F.length(given)), key)
        checked = lambda r: F.concat(country, F.lpad((98 - _account_rest(F.concat(country, F.lit("00"), r))).cast("string"), 2, "0"), r)
        return _let(rest, checked)

    return _within(account, "A-Z0-9", write)


def _address(address: Column, key: Column) -> Column:
    octets = F.split(address, r"\.").cast("array<bigint>")
    return F.array_join(permute(octets, F.array_repeat(F.lit(256).cast("long"), 4), key).cast("array<string>"), ".")


def _read_date(date: Column, order: str) -> Column:
    """A date as written, year first or in this order of day and month; null if there is no such day."""
    return F.regexp_replace(date, r"^(\d\d?)[./](\d\d?)[./](\d{4})$", order).try_cast("date")


def _date(date: Column, key: Column) -> Column:
    """03/04/2020 has the day first. Only where that fails, as in 12/25/2020, the month is first.

    Days after the 12th are permuted among themselves, so the new date is read in the same order, and
    a date has one pseudonym in all notations. Null if the date can't be read.
    """
    high, low = (F.lit(r).cast("long") for r in DAY_RADICES)
    epoch = F.lit(EPOCH).cast("date")

    def another(old: Column) -> Column:
        day = F.datediff(old, epoch).cast("long")
        new = permute(F.array(F.floor(day / low), day % low), F.array(high, low), key)
        return _let(new, lambda row: F.date_add(epoch, (row[0] * low + row[1]).cast("int")))

    def write(read: Column) -> Column:
        day_first = read["day_first"].isNotNull()
        old = F.coalesce(read["day_first"], read["month_first"])
        new = _until(old, another, lambda d: (F.dayofmonth(d) > 12) == (F.dayofmonth(old) > 12))
        short = date.rlike(r"^\d[./]|[./]\d[./]")
        form = F.when(day_first, F.when(short, "d/M/yyyy").otherwise("dd/MM/yyyy")).otherwise(F.when(short, "M/d/yyyy").otherwise("MM/dd/yyyy"))
        form = F.when(date.contains("-"), "yyyy-MM-dd").when(date.contains("."), F.replace(form, F.lit("/"), F.lit("."))).otherwise(form)
        return F.call_function("date_format", new, form)

    read = F.struct(_read_date(date, "$3-$2-$1").alias("day_first"), _read_date(date, "$3-$1-$2").alias("month_first"))
    return _let(read, write)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value that a pattern found, or the value itself if it fails its kind's checks."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    after = lambda start: F.regexp_extract(value, start, 0)
    rest = lambda start: F.substring(value, F.length(after(start)) + 1, F.length(value))
    change_after = lambda start, change: F.concat(after(start), change(rest(start), key))
    octets = F.split(value, r"\.").cast("array<int>")
    return (
        F.when(is_a(EMAIL), F.concat(_permute_characters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(is_a(ACCESS_KEY), change_after("^A[KS]IA", _permute_characters))
        .when(is_a(SECRET), change_after("^[A-Za-z_]+ *[=:] *[\"']?", _permute_characters))
        .when(is_a(DATE), F.coalesce(_date(value, key), value))
        .when(is_a(ADDRESS), F.when(F.forall(octets, lambda o: o < 256), _address(value, key)).otherwise(value))
        .when(is_a(SOCIAL), _social(value, key))
        .when(is_a(BANK_ACCOUNT), F.when(_account_rest(F.replace(value, F.lit(" "), F.lit(""))) == 1, _bank_account(value, key)).otherwise(value))
        .when(is_a("|".join((PHONE, INTERNATIONAL, NATIONAL, NAMED_PHONE))), change_after(COUNTRY, _digits))
        .when(_luhn_sum(value) % 10 == 0, _card(value, key))
        .otherwise(value)
    )


def pseudonymise(text: Column, key: str) -> Column:
    """The text with every value of ``ANY`` that passes its checks replaced. Null stays null."""
    replaced = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, F.lit(key)))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, replaced, lambda b, v: F.concat(b, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike(ANY), joined).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its column ``text`` pseudonymised; every row and other column stays as it is.

    Null and empty texts stay so; repeated rows get equal texts; an empty table stays empty.
    """
    return docs.select([pseudonymise(docs[c], key).alias(c) if c == "text" else docs[c] for c in docs.columns])
