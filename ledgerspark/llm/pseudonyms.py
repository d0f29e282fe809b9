"""Format-preserving pseudonyms for personal data in texts.

Card, phone and identity numbers, IP addresses, dates, e-mail addresses and
access tokens are replaced by other values of the same format. Each replacement
is a keyed permutation: with one key, equal values get equal pseudonyms in every
document, and different values stay different. Only valid values are replaced:
a long number that fails its check digit, or a 31st of April, is left alone.

The permutation is an alternating Feistel network over a value's symbols. In
each round every second symbol is moved by an amount that depends on the key and
on the symbols between, which stay in place. It is built from SQL functions and
runs inside the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

ROUNDS = 10

# An address has up to 64 characters before the @ and 254 in all; the limits also keep the search short on any text.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,24}(?![A-Za-z0-9-])"
EMAIL_LENGTH = 254
TOKEN = (r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]{32})"
         r"""(?<=\b(?i:token|secret|api_?key|password)\s{0,3}[=:]\s{0,3}["']?)[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])""")
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|-[0-9])"
IDENTITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])"
DATES = {
    "yyyy-MM-dd": r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9]|-[0-9])",
    "dd.MM.yyyy": r"(?<![0-9.])[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2}(?![0-9]|\.[0-9])",
    "MM/dd/yyyy": r"(?<![0-9/])[01][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2}(?![0-9]|/[0-9])",
}
OTHERS = "|".join((EMAIL, TOKEN, ADDRESS, PHONE, IDENTITY, *DATES.values()))
# Numbers side by side, at least 13 digits in all, up to where a value of another kind begins.
NUMBERS = (r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]{1,19}+(?![0-9])"
           rf"(?:[ -](?!{OTHERS})[0-9]{{1,19}}+(?![0-9]))*+")
PERSONAL = f"{OTHERS}|{NUMBERS}"

# Digits in each group of a card number as usually written, likeliest first, by the letter that marks its start.
CARD_GROUPS = {"a": ("13,19",), "b": ("4", "4", "4", "4"), "c": ("4", "6", "4,5"), "d": ("4", "4", "4", "4", "3"), "e": ("6", "13")}
MARK = f"[{''.join(CARD_GROUPS)}]"

# The days from 1900 to 2099 number 17 * 4297.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4_297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(symbols: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of an array of numbers, each from 0 up to below its radix."""

    def one_round(state: Column, number: Column) -> Column:
        fixed = F.array_join(F.filter(state, lambda _, i: i % 2 != number % 2).cast("array<string>"), ",")
        salt = F.sha2(F.concat(F.lit(f"{key}|"), number.cast("string"), F.lit("|"), fixed), 256)

        def digits(digest: Column) -> Column:
            # A digest has eight digits for each of eight moving symbols; longer values take further digests.
            more = F.transform(F.sequence(F.lit(1), F.floor((F.size(state) - 1) / 16)), lambda i: F.sha2(F.concat(digest, i.cast("string")), 256))
            return F.when(F.size(state) <= 16, digest).otherwise(F.concat(digest, F.array_join(more, "")))

        def move(amounts: Column) -> Column:
            def one(symbol: Column, i: Column) -> Column:
                amount = F.conv(F.substring(amounts, F.floor(i / 2).cast("int") * 8 + 1, F.lit(8)), 16, 10).cast("long")
                return F.when(i % 2 == number % 2, F.pmod(symbol + amount, F.get(radices, i))).otherwise(symbol)

            return F.transform(state, one)

        return _once(_once(salt, digits), move)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols.cast("array<bigint>"), one_round)


def _characters(text: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """``text`` with every character replaced within its alphabet; others stay in place."""

    def pick(character: Column, known: Callable[[str], Column], other: Column) -> Column:
        for alphabet in reversed(alphabets):
            other = F.when(F.position(character, F.lit(alphabet)) > 0, known(alphabet)).otherwise(other)
        return other

    letters = F.filter(F.split(text, ""), lambda c: c != "")
    # Characters outside the alphabets are left out of the permutation, so that it mixes only what changes.
    moving = F.filter(letters, lambda c: pick(c, lambda _: F.lit(True), F.lit(False)))
    values = F.transform(moving, lambda c: pick(c, lambda a: F.position(c, F.lit(a)) - 1, F.lit(0)))
    radices = F.transform(moving, lambda c: pick(c, lambda a: F.lit(len(a)), F.lit(1)))
    moved = F.zip_with(moving, permute(values, radices, key),
                       lambda c, v: pick(c, lambda a: F.substring(F.lit(a), v.cast("int") + 1, F.lit(1)), c))

    def put_back(done: Column, character: Column) -> Column:
        changes = pick(character, lambda _: F.lit(True), F.lit(False))
        return F.struct(
            F.concat(done["text"], F.when(changes, F.get(done["left"], done["at"])).otherwise(character)).alias("text"),
            (done["at"] + changes.cast("int")).alias("at"), done["left"].alias("left"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"), moved.alias("left"))
    return F.aggregate(letters, start, put_back, lambda done: done["text"])


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digit_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits; the last digit counts once, the one before it twice, and so on."""
    values = F.reverse(F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c: c.cast("int")))
    counted = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).otherwise(2 * v - F.when(v > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda total, v: total + v)


def _is_card(text: Column) -> Column:
    """Whether the digits of ``text`` end in the right check digit; false for zeros only and for no digits."""
    return text.rlike("[1-9]") & (_digit_sum(F.regexp_replace(text, "[ -]", "")) % 10 == 0)


def _card(text: Column, key: str) -> Column:
    """The pseudonym of a card number, with its check digit made right again."""
    body = _characters(F.substring(text, F.lit(1), F.length(text) - 1), key, (DIGITS,))
    unchecked = F.concat(F.regexp_replace(body, "[ -]", ""), F.lit("0"))
    return F.concat(body, F.pmod(-_digit_sum(unchecked), F.lit(10)).cast("string"))


def _written(groups: tuple[str, ...], between: str = "") -> str:
    """The pattern of a number in ``groups``, all parted by spaces or all by hyphens."""
    return "(?:" + "|".join((separator + between).join(f"[0-9]{{{size}}}" for size in groups) for separator in " -") + ")(?![0-9])"


def _cards(numbers: Column, key: str) -> Column:
    """``numbers`` with the card numbers among them replaced.

    A card number in a usual grouping is found whatever numbers stand beside
    it: every place where one with a right check digit starts is marked, then
    the marked ones are replaced from left to right. Without any, all the
    numbers together may be one card number in an unusual grouping.
    """
    marked_card = "|".join(mark + _written(groups, f"{MARK}?") for mark, groups in CARD_GROUPS.items())

    def mark(number: Column, ahead: Column) -> Column:
        found = number
        for letter, groups in reversed(CARD_GROUPS.items()):
            found = F.when(_is_card(F.regexp_extract(ahead, f"^{_written(groups)}", 0)), F.concat(F.lit(letter), number)).otherwise(found)
        return found

    def replace(marked: Column) -> Column:
        cards = F.regexp_extract_all(marked, F.lit(marked_card), F.lit(0))
        parts = F.zip_with(F.split(marked, marked_card, -1), F.transform(cards, lambda card: _card(F.regexp_replace(card, MARK, ""), key)),
                           lambda before, card: F.concat(F.regexp_replace(before, MARK, ""), F.coalesce(card, F.lit(""))))
        return (F.when(marked.rlike(MARK), F.array_join(parts, ""))
                .when(marked.rlike("^[0-9](?:[ -]?[0-9]){12,18}$") & _is_card(marked), _card(marked, key)).otherwise(marked))

    # The longest usual grouping has 23 characters; one more shows whether its last number ends there.
    each = F.lit("(?=([0-9 -]{1,24}))[0-9]+[ -]?")
    marked = F.zip_with(F.regexp_extract_all(numbers, each, F.lit(0)), F.regexp_extract_all(numbers, each, F.lit(1)), mark)
    return _once(F.array_join(marked, ""), replace)


def _date(text: Column, pattern: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    size = DAY_RADICES[1]
    moved = permute(F.array(F.floor(day / size), day % size), F.array(*map(F.lit, DAY_RADICES)), key)
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(moved, F.lit(0)) * size + F.get(moved, F.lit(1))).cast("int"))
    return F.when(day.isNotNull(), F.date_format(other, pattern))


def _identity(text: Column, key: str) -> Column:
    """Area 1 to 899 without 666, group 1 to 99, serial 1 to 9999."""
    area, group, serial = (F.get(F.split(text, "-"), F.lit(i)).cast("int") for i in range(3))
    numbers = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    moved = permute(numbers, F.array(F.lit(898), F.lit(99), F.lit(9_999)), key)
    place = F.get(moved, F.lit(0))
    return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1),
                           F.get(moved, F.lit(1)) + 1, F.get(moved, F.lit(2)) + 1)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``; the value itself when it is not valid."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    name = F.substring(value, F.lit(1), F.length(value) - F.length(ending))
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    octets = permute(F.split(value, r"\.").cast("array<bigint>"), F.array_repeat(F.lit(256), 4), key)
    hexadecimal = F.when(value == F.upper(value), F.upper(_characters(F.lower(value), key, ("0123456789abcdef",))))
    found = (
        F.when(F.contains(value, F.lit("@")) & (F.length(value) > EMAIL_LENGTH), value)
        .when(F.contains(value, F.lit("@")), F.concat(_characters(name, key, (DIGITS, LOWER, UPPER)), ending))
        .when(whole(ADDRESS), F.array_join(octets.cast("array<string>"), "."))
        .when(whole(IDENTITY), _identity(value, key))
    )
    for pattern, expression in DATES.items():
        found = found.when(whole(expression), _date(value, pattern, key))
    found = (
        found.when(whole(PHONE), F.concat(country, _characters(number, key, (DIGITS,))))
        .when(whole("[0-9a-fA-F]{32,128}"), F.coalesce(hexadecimal, _characters(F.lower(value), key, ("0123456789abcdef",))))
        .otherwise(_cards(value, key))
    )
    return F.coalesce(found, value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; all other columns are left as they are.

    Texts without personal data, empty ones included, come back unchanged, and
    a null text stays null. Texts may have any length; what looks like an e-mail
    address but is too long for one is left alone. Keep ``key`` secret: whoever has it can undo the
    replacement.
    """
    text = F.col(f"`{column}`")
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    replaced = F.zip_with(between, F.transform(found, lambda value: pseudonym(value, key)),
                          lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    return docs.withColumn(column, F.when(text.rlike(PERSONAL), F.array_join(replaced, "")).otherwise(text))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "example key") -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), key)
