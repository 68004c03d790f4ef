"""Replace personal data in texts by pseudonyms of the same format.

A value is permuted among all valid values of its kind by a Feistel network
with a secret key: a card number becomes another card number with a right
check digit, a date another date. Equal values get equal pseudonyms in every
text, so documents about one person stay linked, and whoever holds the key
could undo it. Only SQL functions are used; texts without personal data are passed
through after one search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tables import read

# What is looked for, by kind. Earlier kinds win where two could match.
KINDS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}+@[A-Za-z0-9](?:[A-Za-z0-9-]{0,62}\.)+[A-Za-z]{2,24}",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
              r"|(?i:password|passwd|secret|token|api_?key)[ ]?[=:][ ]?[\"']?[A-Za-z0-9+/_-]{8,})",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)",
    "phone": r"(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?"
             r"|(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|[2-9]\d\d[ .-]\d{3}[ .-]))\d{4}(?!\w)",
    "abroad": r"(?<![\w+])\+(?!1)\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}\d(?!\w)",
    "person": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "date": r"(?<![\w.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])|(?<![\w.])[0-3]\d\.[01]\d\.(?:19|20)\d\d(?!\w)"
            r"|(?<![\w/])[01]\d/[0-3]\d/(?:19|20)\d\d(?![\w/])",
    # Digits in fours may run on into other numbers; _cards finds the cards among them.
    "card": r"(?<!\w)(?:[2-6]\d{3}(?:[ -]\d{4}(?!\w|-\d\d-\d\d)){3,}(?:[ -]\d{3}(?!\w|[ .-]\d{3}[ .-]\d{4}))?"
            r"|3\d{3}[ -]\d{6}[ -]\d{4,5}|[2-6]\d{12,18})(?!\w)",
}
ANY_KIND = "|".join(KINDS.values())

ROUNDS = 6
FIRST_DAY, DAYS = "1900-01-01", 73_000
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _number(text: Column) -> Column:
    return text.cast("long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that reads it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hash(key: str, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def permute(value: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to left * right - 1.

    The number is split in two digits of the bases left and right; in turn
    each is moved by a hash of the other.
    """
    left, right = F.lit(left).cast("long"), F.lit(right).cast("long")
    start = F.struct(((value - F.pmod(value, right)) / right).cast("long").alias("x"),
                     F.pmod(value, right).alias("y"), left.alias("m"), right.alias("n"))

    def turn(state: Column, i: Column) -> Column:
        moved = F.conv(F.substring(_hash(key, kind, i, state["y"]), 1, 14), 16, 10).cast("long")
        return F.struct(state["y"].alias("x"), F.pmod(state["x"] + moved, state["m"]).alias("y"),
                        state["n"].alias("m"), state["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["x"] * s["n"] + s["y"])


def permute_characters(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the texts with the same length, letter cases and places of digits."""
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("x"),
                     F.substring(text, half + 1, F.length(text)).alias("y"))

    def shifted(c: Column, by: Column) -> Column:
        result = c
        for alphabet in ALPHABETS:
            at = F.instr(F.lit(alphabet), c)
            result = F.when(at > 0, F.substring(F.lit(alphabet), (at - 1 + by) % len(alphabet) + 1, F.lit(1))) \
                .otherwise(result)
        return result

    def turn(state: Column, i: Column) -> Column:
        digest = _hash(key, kind, i, state["y"])
        moved = _once(digest, lambda known: F.transform(F.split(state["x"], ""), lambda c, j: shifted(
            c, F.conv(F.substring(known, j * 3 % 60 + 1, F.lit(3)), 16, 10).cast("int"))))
        return F.struct(state["y"].alias("x"), F.array_join(moved, "").alias("y"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["x"], s["y"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(text: Column, digits: Column) -> Column:
    """Put digits, one by one, into the places that hold digits in a text."""
    return _once(digits, lambda new: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike(r"^\d$"), F.substring(new, F.length(_digits(F.substring(text, F.lit(1), i + 1))), F.lit(1)))
        .otherwise(c)), ""))


def luhn_sum(digits: Column) -> Column:
    """The sum whose last digit is 0 for a valid card number."""
    def add(known: Column) -> Column:
        def step(total: Column, i: Column) -> Column:
            digit = F.substring(known, F.length(known) - i, F.lit(1)).cast("int") * (i % 2 + 1)
            return total + digit - F.when(digit > 9, 9).otherwise(0)

        return F.aggregate(F.sequence(F.lit(0), F.length(known) - 1), F.lit(0), step)

    return _once(digits, add)


def _card(text: Column, key: str) -> Column:
    digits = _digits(text)
    inner = F.length(digits) - 2
    # The first digit names the industry and stays; the last is the check digit.
    changed = F.concat(F.substring(digits, 1, 1), permute_characters(
        F.substring(digits, F.lit(2), inner), key, "card"))

    def checked(new: Column) -> Column:
        return F.concat(new, ((10 - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10).cast("string"))

    return F.when(luhn_sum(digits) % 10 == 0, _refill(text, _once(changed, checked))).otherwise(text)


def _cards(text: Column, key: str) -> Column:
    """Replace the cards in a run of digits in fours; a year or another number beside them stays.

    A card has four groups, or four and a last one of three digits.
    """
    def step(state: Column, i: Column) -> Column:
        at = i * 5 + 1
        four, rest = F.substring(text, at, F.lit(19)), F.substring(text, at, F.length(text))

        def valid(card: Column) -> Column:
            return card.rlike(r"^[2-6]\d{3}([ -]\d{4}){3}([ -]\d{3})?$") & (luhn_sum(_digits(card)) % 10 == 0)

        def after(new: Column, length: int) -> Column:
            return F.struct(F.concat(state["done"], new, F.substring(text, at + length, F.lit(1))).alias("done"),
                            (at + length + 1).alias("next"))

        return F.when(at < state["next"], state).when(valid(four), after(_card(four, key), 19)) \
            .when(valid(rest), after(_card(rest, key), 23)).otherwise(after(F.substring(text, at, F.lit(4)), 4))

    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.floor((F.length(text) - 1) / 5).cast("int")), start, step, lambda s: s["done"])


def _phone(text: Column, key: str) -> Column:
    """Permute a number among those whose area and exchange are as valid (from 200) or invalid as its own."""
    digits = _digits(text)
    own = F.right(digits, F.lit(10))
    area, exchange = _number(F.substring(own, 1, 3)), _number(F.substring(own, 4, 3))
    first_area, first_exchange = (F.when(part < 200, 0).otherwise(200) for part in (area, exchange))
    areas, lines = F.when(area < 200, 200).otherwise(800), F.when(exchange < 200, 2_000_000).otherwise(8_000_000)
    new = permute((area - first_area) * lines + (exchange - first_exchange) * 10_000 + _number(F.substring(own, 7, 4)),
                  areas, lines, key, "phone")
    return _refill(text, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), _once(new, lambda n: F.format_string(
        "%03d%07d", ((n - n % lines) / lines).cast("long") + first_area, n % lines + first_exchange * 10_000))))


def _address(text: Column, key: str) -> Column:
    value = F.aggregate(F.split(text, r"\."), F.lit(0).cast("long"), lambda total, part: total * 256 + _number(part))
    new = permute(value, 65_536, 65_536, key, "address")
    return _once(new, lambda n: F.concat_ws(".", *(F.shiftright(n, bits).bitwiseAND(F.lit(255)) for bits in (24, 16, 8, 0))))


def _person(text: Column, key: str) -> Column:
    area, group, serial = (_number(F.split_part(text, F.lit("-"), F.lit(i))) for i in (1, 2, 3))
    value = (area - F.when(area > 666, 2).otherwise(1)) * 989_901 + (group - 1) * 9_999 + serial - 1
    new = permute(value, 898, 989_901, key, "person")

    def written(n: Column) -> Column:
        rest = n % 989_901
        area = ((n - rest) / 989_901).cast("long")
        group = ((rest - rest % 9_999) / 9_999).cast("long")
        return F.format_string("%03d-%02d-%04d", area + F.when(area >= 665, 2).otherwise(1), group + 1, rest % 9_999 + 1)

    return _once(new, written)


def _date(text: Column, key: str) -> Column:
    result = text
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d\d/", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(text, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day.cast("long"), 250, DAYS // 250, key, "date").cast("int"))
        result = F.when(text.rlike(shape) & day.between(0, DAYS - 1), F.date_format(new, form)).otherwise(result)
    return result


def _secret(text: Column, key: str) -> Column:
    name = F.regexp_extract(text, r"""^(?:AKIA|[A-Za-z_]+ ?[=:] ?["']?)""", 0)
    return F.concat(name, permute_characters(F.substring(text, F.length(name) + 1, F.length(text)), key, "secret"))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its kind's validation stays."""
    return F.when(text.contains("@"), F.concat(
        permute_characters(F.substring_index(text, "@", 1), key, "email"), F.lit("@"),
        F.substring_index(text, "@", -1))) \
        .when(text.rlike(f"^(?:{KINDS['secret']})$"), _secret(text, key)) \
        .when(text.rlike(f"^(?:{KINDS['address']})$"), _address(text, key)) \
        .when(text.rlike(f"^(?:{KINDS['phone']})$"), _phone(text, key)) \
        .when(text.startswith("+"), F.concat(F.substring(text, 1, 3), _refill(
            F.substring(text, F.lit(4), F.length(text)),
            permute_characters(_digits(F.substring(text, F.lit(4), F.length(text))), key, "abroad")))) \
        .when(text.rlike(f"^(?:{KINDS['person']})$"), _person(text, key)) \
        .when(text.rlike(f"^(?:{KINDS['date']})$"), _date(text, key)) \
        .when(text.rlike(r"^\d{4}[ -]\d{4}[ -]"), _cards(text, key)) \
        .otherwise(_card(text, key))


def with_pseudonyms(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace e-mail names, secrets, IP addresses, phone, person and card numbers and dates.

    docs: any table with a text column; all columns are kept as they are but
    for the text. Every replacement has the length of the value it replaces, IP
    addresses aside. Card numbers are replaced only with a right check digit and dates only if the day
    exists, so other numbers stay. Null and empty texts stay; repeated
    rows get equal results; an empty table gives an empty result.
    """
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0))
    between = F.split(text, ANY_KIND, -1)
    changed = F.concat(F.transform(found, lambda value: pseudonym(value, key)), F.array(F.lit("")))
    renewed = F.array_join(F.zip_with(between, changed, lambda part, new: F.concat(part, new)), "")
    return docs.withColumn(text_column, F.when(text.rlike(ANY_KIND), renewed).otherwise(text))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The key is the setting ``spark.souk.pseudonymKey``; without it a public
    trial key is used, which keeps the formats but protects nobody.
    """
    return with_pseudonyms(read(spark, data_dir, "documents"), spark.conf.get("spark.souk.pseudonymKey", "trial"))
