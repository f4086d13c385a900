"""Secrets in texts: known forms, and strings that look random to a battery of tests.

Everything is a Spark expression. Three known forms are found by pattern. Other
long strings of an encoding's characters are tested for randomness: a
chi-squared test for even use of the alphabet, a runs test and a test for serial
correlation. Ordinary text around each string goes through the same tests; how
often it passes tells, for each range of lengths, which result to demand so that
few of the strings reported are ordinary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.functions.binding import bound
from dagledger.llm.spans import blanked, pattern_spans
from dagledger.session import staged

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

#: Stands for the characters of secrets already found.
_FOUND = "\x01"
#: Strings to test: 20 characters or more of the base64 alphabets.
CODED = r"[A-Za-z0-9+/_\x01-]{20,}"
#: The alphabet with letters that are frequent in prose first, so that prose in one case fills few of its ranges.
_COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"
#: Each encoding with the strings it may write and its alphabet in a fixed order; the first that fits is taken.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", _COMMON_FIRST.upper() + "234567"),
    (r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+$", _COMMON_FIRST + "234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", _COMMON_FIRST.upper() + "0123456789"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", _COMMON_FIRST + "0123456789"),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Alphabets are cut into equal ranges, so that short strings fill them: the first of these numbers that divides their size.
CELLS = (8, 9)
LENGTHS = (20, 32, 64)
GRADES = 50
LEAST = 0.01


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z`` (Lin's approximation)."""
    side = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z > 0, side).otherwise(1 - side)


def _moments(codes: Column, ranges: Column) -> Column:
    """What the three tests need of an array of numbers from 0 to 1, which fall into equal ``ranges``."""
    n = F.size(codes)
    high = F.size(F.filter(codes, lambda c: c >= 0.5))
    following = F.zip_with(F.slice(codes, 1, F.greatest(n - 1, F.lit(0))), F.slice(codes, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + of(v))

    cells = F.transform(
        F.sequence(F.lit(0), ranges - 1), lambda k: F.size(F.filter(codes, lambda c: F.floor(c * ranges) == k)).cast("double")
    )
    return F.struct(
        n.cast("double").alias("n"),
        ranges.cast("double").alias("ranges"),
        high.cast("double").alias("high"),
        total(cells, lambda c: c * c).alias("squares"),
        (1 + F.size(F.filter(following, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))).cast("double").alias("runs"),
        total(following, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5)).alias("serial"),
    )


def _chance(m: Column) -> Column:
    """The smallest p-value of the three tests, times three: near 0 for ordinary text, evenly spread for random strings."""
    n, high = m["n"], m["high"]
    free = m["ranges"] - 1
    chi = F.greatest(m["ranges"] / n * m["squares"] - n, F.lit(0.0))
    even = _tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    both = 2 * high * (n - high)
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    runs = 2 * _tail(F.abs(m["runs"] - 1 - both / n) / spread)
    serial = 2 * _tail(F.abs(m["serial"]) * 12 / F.sqrt(n - 1))
    usable = (n >= LENGTHS[0]) & (both > n)
    return F.when(usable, F.least(F.lit(1.0), 3 * F.least(even, runs, serial))).otherwise(0.0)


def _codes(string: Column, alphabet: Column) -> Column:
    size = F.char_length(alphabet)
    places = F.transform(F.split(string, ""), lambda c: F.when(c != "", F.position(c, alphabet)).otherwise(0))
    return F.transform(F.filter(places, lambda p: p > 0), lambda p: (p - 0.5) / size)


def _is_secret(assignment: Column) -> Column:
    """Whether a match of ``ASSIGN`` gives a value of 6 or more characters."""
    return F.char_length(F.regexp_extract(assignment, ASSIGN, 1)) >= 6


def _tested(text: Column) -> Column:
    """Strings of an encoding outside the known forms, with their chance and that of the ordinary text before them."""

    def alphabet(string: Column) -> Column:
        found = F.lit(None).cast("string")
        for form, letters in reversed(ENCODINGS):
            found = F.when(string.rlike(form), letters).otherwise(found)
        return found

    rest = blanked(blanked(blanked(text, ASSIGN, _FOUND, _is_secret), ACCESS, _FOUND), HEX, _FOUND)
    strings = F.filter(pattern_spans(rest, CODED), lambda s: ~F.contains(s["match"], F.lit(_FOUND)) & alphabet(s["match"]).isNotNull())

    def moments(string: Column, letters: Column) -> Column:
        ranges = F.when(F.char_length(letters) % CELLS[0] == 0, CELLS[0]).otherwise(CELLS[1])
        return bound(_codes(string, letters), lambda codes: _moments(codes, ranges))

    def prepare(s: Column) -> Column:
        length = s["end"] - s["start"]
        plain = F.right(F.regexp_replace(F.right(s["gap"], 8 * length), r"[^A-Za-z0-9]", ""), length)
        return bound(
            alphabet(s["match"]),
            lambda letters: F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.char_length(letters).alias("letters"),
                moments(s["match"], letters).alias("own"),
                moments(plain, letters).alias("plain"),
            ),
        )

    return F.transform(
        F.transform(strings, prepare),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["letters"].alias("letters"),
            _chance(s["own"]).alias("chance"),
            _chance(s["plain"]).alias("plain_chance"),
        ),
    )


def _limits(tested: DataFrame, false_share: float) -> dict[tuple[int, int], float]:
    """The lowest chance to accept for each range of lengths and size of alphabet.

    Counts how many strings, and how many ordinary texts of the same length,
    reach each grade; a few hundred counts come to the driver.
    """

    def grade(chance: str) -> Column:
        return F.floor(F.col(chance) * GRADES).cast("int")

    spans = tested.select(F.explode("tested").alias("t")).select(
        F.struct(_length_range(F.col("t.end") - F.col("t.start")), "t.letters").alias("range"), "t.chance", "t.plain_chance"
    )
    own = spans.groupBy("range", grade("chance").alias("grade")).agg(F.count("*").alias("own"), F.lit(0).alias("plain"))
    plain = spans.groupBy("range", grade("plain_chance").alias("grade")).agg(F.lit(0).alias("own"), F.count("*").alias("plain"))
    counts = own.union(plain).collect()
    limits = {}
    for at in {tuple(r["range"]) for r in counts}:
        for lowest in range(GRADES, -1, -1):
            own, plain = (sum(r[c] for r in counts if tuple(r["range"]) == at and r["grade"] >= lowest) for c in ("own", "plain"))
            if plain <= false_share * own:
                limits[at] = max(LEAST, lowest / GRADES)
    return limits


def _length_range(length: Column) -> Column:
    return sum(((length >= low).cast("int") for low in LENGTHS[1:]), F.lit(0))


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id`` and ``spans``, one row for each row of ``docs``: an array of
    ``start``, ``rank``, ``kind`` and ``end`` (code points, end exclusive), ordered by start,
    then kind. The kinds:

    * ``assign``: a password, secret, token or API key that is given a value of 6 or more characters;
    * ``access``: ``AKIA`` and 16 or more capitals or digits;
    * ``hex``: 24 or more of ``0-9a-f``;
    * ``random``: another string of 20 or more characters that writes an encoding's
      alphabet as evenly and irregularly as random data would. Of those
      reported, about ``false_share`` at most are expected to be ordinary text.

    A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(pattern_spans(text, ASSIGN), lambda s: _is_secret(s["match"]))
    kinds = {"assign": assign, "access": pattern_spans(text, ACCESS), "hex": pattern_spans(text, HEX)}

    def labelled(spans: Column, kind: str) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")),
        )

    known = F.concat(*(labelled(spans, kind) for kind, spans in kinds.items()))
    found = docs.select("doc_id", text.alias("text"), known.alias("known"))
    found = staged(found.select("doc_id", "known", _tested(F.col("text")).alias("tested")), "secret-spans")
    limits = _limits(found, false_share)

    def accepted(s: Column) -> Column:
        length = _length_range(s["end"] - s["start"])
        least = F.lit(2.0)
        for (at, letters), limit in limits.items():
            least = F.when((length == at) & (s["letters"] == letters), limit).otherwise(least)
        return s["chance"] >= least

    spans = F.array_sort(F.concat("known", labelled(F.filter("tested", accepted), "random")))
    return found.select("doc_id", spans.alias("spans"))
