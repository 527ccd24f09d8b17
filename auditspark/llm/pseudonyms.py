"""Replace personal numbers, addresses and dates in texts by format-preserving pseudonyms.

What is found is first validated (card numbers by their check digit, network
addresses and dates by their ranges) and then permuted by a keyed Feistel
network inside its own format: a card number becomes another valid card number,
a date another date. Equal values get equal pseudonyms in every document, so
they stay linked, and only who holds the key can undo them. All of it is SQL
functions; texts without a match pass through unchanged.

Kinds: card numbers of 13 to 19 digits, phone numbers, social security numbers,
e-mail addresses, IPv4 addresses, secret tokens of 32 or more letters and digits,
and dates like 2024-02-29 or 02/29/2024, which get linked pseudonyms.

Defined results: a null text stays null and an empty one empty, with 0
replacements; rows are neither added nor dropped; other columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# The days of 1900 to 2099: 73,049 = 17 * 4297.
DAYS = (17, 4297)

# Repeated groups are possessive: the regex engine keeps no stack for them, however often they repeat.
EMAIL = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@"
    r"(?:[A-Za-z0-9-]++\.(?=[A-Za-z]{2}|[A-Za-z0-9-]++\.))++[A-Za-z]{2,}"
)
TOKEN = r"(?<![\p{L}\p{N}])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{32,}(?![\p{L}\p{N}])"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
SLASHED_DATE = r"(?<![\d/])(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])/(?:19|20)\d\d(?![\d/])"
# Phone numbers without a country code, and social security numbers; both have fixed ranges.
DASHED = (
    r"(?<![\d-])(?:[2-9]\d\d-[2-9]\d\d-\d{4}"
    r"|(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})(?![\d-])"
)
# Usual groupings of a card number; one in fours may have up to three digits more.
FOURS = r"\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3})"
CARD_SHAPE = rf"(?:\d{{13,19}}|{FOURS}|\d{{4}}(?: \d{{6}} \d{{4,5}}|-\d{{6}}-\d{{4,5}}))(?!\d)"
LONG_SHAPE = rf"{FOURS}[ -]\d{{1,3}}(?!\d)"
# Numbers of country code 1 have ten more digits; others end where a card number starts, at the latest.
PHONE = (
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    rf"|\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2}}(?:(?![ .-]{CARD_SHAPE})[ .-]?\d{{2,4}})?(?!\d)"
    r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
)
# An unbroken number, or all whole numbers in a row that may hold a grouped one; values of other kinds end the row.
CARD = (
    r"(?<![\d.])(?:\d{13,19}(?!\d|\.\d)"
    rf"|(?=\d(?:[ -]?\d){{12}})\d++(?!\.\d)(?:[ -](?!\d{{13}}|{EMAIL}|{TOKEN}|{IPV4}|{DATE}|{SLASHED_DATE}|{DASHED})\d++(?!\.\d))*+)"
)
ANY = "|".join((EMAIL, TOKEN, IPV4, DATE, SLASHED_DATE, DASHED, PHONE, CARD))


def keyed_digest(key: str, *values: Column) -> Column:
    """The SHA-256 of the key and some values; without the key it can't be told."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(v.cast("string") for v in values)), 256)


def keyed_number(key: str, *values: Column) -> Column:
    """A number below 2 ** 62 that depends on the key and some values."""
    return F.xxhash64(keyed_digest(key, *values)).bitwiseAND(F.lit((1 << 62) - 1))


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``."""
    halves = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        moved = (a + keyed_number(key, i, b)) % left
        kept = (b + keyed_number(key, i, a)) % right
        return F.struct(F.when(i % 2 == 0, moved).otherwise(a).alias("a"), F.when(i % 2 == 1, kept).otherwise(b).alias("b"))

    return F.aggregate(turns, halves, turn, lambda pair: pair["a"] * right + pair["b"])


def permute_characters(value: Column, key: str) -> Column:
    """A keyed permutation of all texts with the same places of digits, capitals and small letters."""

    def moved(half: Column, other: Column, turn: int) -> Column:
        def shift(digest: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                # 260 is a multiple of both 10 and 26.
                step, code = F.pmod(F.xxhash64(digest, i), F.lit(260)), F.ascii(c)
                new = F.when(code.between(48, 57), 48 + (code - 48 + step) % 10)
                for first in (65, 97):
                    new = new.when(code.between(first, first + 25), first + (code - first + step) % 26)
                return F.when(new.isNull(), c).otherwise(F.chr(new))

            return F.array_join(F.transform(F.split(half, ""), one), "")

        # One secret digest for each half; a list of one binds it, so it isn't worked out again for every character.
        return F.transform(F.array(keyed_digest(key, F.lit(turn), other)), shift)[0]

    middle = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(value.substr(F.lit(1), middle).alias("a"), value.substr(middle + 1, F.length(value)).alias("b"))

    def turn(pair: Column, i: Column) -> Column:
        first = F.struct(moved(pair["a"], F.concat(pair["b"], i.cast("string")), 0).alias("a"), pair["b"].alias("b"))
        second = F.struct(pair["a"].alias("a"), moved(pair["b"], F.concat(pair["a"], i.cast("string")), 1).alias("b"))
        return F.when(i % 2 == 0, first).otherwise(second)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, turn, lambda p: F.concat(p["a"], p["b"]))


def check_digit(digits: Column) -> Column:
    """The Luhn check digit that completes some digits."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))

    def add(total: Column, place: Column) -> Column:
        double = place["d"] * 2
        folded = F.when(double > 9, double - 9).otherwise(double)
        return total + F.coalesce(F.when(place["i"] % 2 == 0, folded).otherwise(place["d"]), F.lit(0))

    return F.pmod(10 - F.aggregate(places, F.lit(0), add) % 10, F.lit(10)).cast("string")


def card_pseudonym(value: Column, key: str) -> Column:
    """Another valid card number with the separators of ``value``."""
    digits = F.regexp_replace(value, r"\D", "")
    hidden = permute_characters(digits.substr(F.lit(1), F.length(digits) - 1), f"{key} card")
    card = F.concat(hidden, check_digit(hidden))
    return F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.rlike(r"^\d$"),
            F.struct(F.concat(s["out"], card.substr(s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: s["out"],
    )


def is_card(value: Column) -> Column:
    """Whether a number has the length and the check digit of a card number."""
    digits = F.regexp_replace(value, r"\D", "")
    last = digits.substr(F.length(digits), F.lit(1))
    return F.length(digits).between(13, 19) & (last == check_digit(digits.substr(F.lit(1), F.length(digits) - 1)))


def hide_cards(numbers: Column, key: str) -> Column:
    """Numbers in a row with the card numbers among them replaced (``text``), and how many those are (``n``).

    Every place where a usual grouping fits is tried by its check digit, so numbers
    beside a card don't hide it. If none is valid, all digits together may be one.
    """
    shaped = [F.regexp_extract_all(numbers, F.lit(rf"(?<!\d)(?=({shape}))"), F.lit(1)) for shape in (CARD_SHAPE, LONG_SHAPE)]
    cards = F.filter(F.array_distinct(F.concat(*shaped, F.array(numbers))), is_card)

    def hide(done: Column, card: Column) -> Column:
        left = F.length(F.replace(done["text"], card, F.lit("")))
        times = ((F.length(done["text"]) - left) / F.length(card)).cast("int")
        new = F.when(times > 0, F.replace(done["text"], card, card_pseudonym(card, key))).otherwise(done["text"])
        return F.struct(new.alias("text"), (done["n"] + times).alias("n"))

    return F.aggregate(cards, F.struct(numbers.alias("text"), F.lit(0).alias("n")), hide)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself where it isn't valid."""
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o.cast("long"))
    permuted = permute_number(number, 1 << 16, 1 << 16, f"{key} address")
    address = F.array_join(F.transform(F.array(*(F.lit(1 << s) for s in (24, 16, 8, 0))), lambda s: F.floor(permuted / s) % 256), ".")

    start = F.lit(FIRST_DAY).cast("date")
    slashed = value.contains("/")
    iso = F.when(slashed, F.regexp_replace(value, "(..)/(..)/(....)", "$3-$1-$2")).otherwise(value)
    day = F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), start)
    hidden = F.date_add(start, permute_number(day, *DAYS, f"{key} date").cast("int"))
    date = F.when(slashed, F.date_format(hidden, "MM/dd/yyyy")).otherwise(F.date_format(hidden, "yyyy-MM-dd"))

    at = F.instr(value, "@")
    email = F.concat(permute_characters(value.substr(F.lit(1), at - 1), f"{key} email"), value.substr(at, F.length(value)))
    return (
        F.when(at > 0, email)
        .when(value.rlike(f"^(?:{IPV4})$"), address)
        .when(value.rlike(f"^(?:{DATE}|{SLASHED_DATE})$"), F.coalesce(date, value))
        .when(value.rlike(f"^{DASHED}$"), permute_characters(value, f"{key} phone"))
        .when(value.rlike(r"^[+(]"), permute_characters(value, f"{key} phone"))
        .when(value.rlike("[A-Za-z]"), permute_characters(value, f"{key} token"))
        .otherwise(hide_cards(value, key)["text"])
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace ``text_col`` by its pseudonymised text; ``count_col``, if given, gets the number of replaced values."""
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    new = F.transform(found, lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Most texts have neither a digit nor an @, which is quick to see.
    has = text.rlike("[0-9@]") & text.rlike(ANY)
    out = docs.withColumn(text_col, F.when(has, joined).otherwise(text))
    if count_col is None:
        return out

    def count(old: Column, new: Column) -> Column:
        # Numbers in a row can hold several cards.
        row = old.rlike(r"^[\d -]+$") & ~old.rlike(f"^(?:{DATE}|{DASHED})$")
        return F.when(old == new, 0).when(row, hide_cards(old, key)["n"]).otherwise(1)

    counts = F.zip_with(found, new, count)
    changed = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    return docs.withColumns({count_col: F.when(has, changed).otherwise(0), text_col: F.when(has, joined).otherwise(text)})
