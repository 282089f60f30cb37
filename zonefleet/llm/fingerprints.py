"""Compare versions of a document through invertible Bloom lookup sketches.

A document's paragraphs, long ones cut at punctuation, are hashed to digests.  A
sketch adds each digest to three cells that keep a count and two exclusive ors; its
cells are the document's fingerprint, and can be kept as text.  Subtracting two
fingerprints cell by cell leaves only the digests that differ; cells left with one
digest reveal it, and taking it out of its other cells reveals more.

A fingerprint has room for about a dozen differing digests, however long the text.  Where
two differ by more, both are sketched again, larger: digests are dealt by hash to as
many small sketches as hold about four each, so the work grows little faster than the
text.  All of it is column expressions.

Null texts count as empty; equal texts, repeated rows among them, have equal
fingerprints.  Texts may be of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = r"(?s).{40,240}?(?:[.,;:!?|]\s|\n)|.{1,240}"
PER_SKETCH = 4
WIDTH, LARGER = 8, 20  # cells that each of the three hashes chooses from, at first and on failure
ROUNDS = 6


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; null counts as empty."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def fingerprint(digests: Column) -> Column:
    """The cells of a document's sketch, as ``peel`` and ``likeness`` take them."""
    return sketch(digests, WIDTH)


def as_text(cells: Column) -> Column:
    """A fingerprint as text: count, digests and checks of each cell, ``-`` for an empty one."""
    return F.array_join(F.transform(cells, lambda c: F.when((c["n"] == 0) & (c["key"] == 0), "-").otherwise(
        F.concat_ws(":", c["n"], c["key"], c["check"]))), ",")


def from_text(text: Column) -> Column:
    """The fingerprint that ``as_text`` wrote."""
    def cell(part: Column) -> Column:
        value = lambda i: F.coalesce(F.try_element_at(part, F.lit(i)).try_cast("long"), F.lit(0))
        return F.struct(value(1).cast("int").alias("n"), value(2).alias("key"), value(3).alias("check"))

    return F.transform(F.split(text, ","), lambda c: cell(F.split(c, ":")))


def _cell(digests: Column) -> Column:
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return F.aggregate(digests, empty, lambda s, d: _add(s, F.lit(1), d))


def _add(cell: Column, n: Column, digest: Column) -> Column:
    return F.struct((cell["n"] + n).alias("n"), cell["key"].bitwiseXOR(digest).alias("key"), cell["check"].bitwiseXOR(F.xxhash64(digest)).alias("check"))


def _cells_of(digest: Column, width: int) -> Column:
    """The digest's three cells as bits, one in each third of the sketch."""
    places = [F.pmod(F.shiftrightunsigned(digest, bit), F.lit(width)).cast("int") + third * width for third, bit in enumerate((3, 16, 29))]
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def sketch(digests: Column, width: int) -> Column:
    """The cells of a sketch, three times ``width``, at most 60 altogether."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("key"), _cells_of(d, width).alias("cells")))
    return let(placed, lambda items: F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), lambda i: _cell(
        F.transform(F.filter(items, lambda p: F.getbit(p["cells"], i) == 1), lambda p: p["key"]))))


def peel(a: Column, b: Column, width: int = WIDTH, rounds: int = ROUNDS) -> Column:
    """The digests that two sketches differ by; null if peeling stops before all are found.

    An array of (n, key): n is 1 for a digest that only ``a`` has, -1 for one of ``b``.
    """
    cells = F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check")))

    def alone(cells: Column) -> Column:
        sure = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        return F.array_distinct(F.transform(sure, lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))

    def take_out(state: Column, _: Column) -> Column:
        return let(alone(state["cells"]), lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            let(F.transform(found, lambda p: F.struct(p["n"].alias("n"), p["key"].alias("key"), _cells_of(p["key"], width).alias("cells"))),
                lambda placed: F.transform(state["cells"], lambda c, i: F.aggregate(
                    F.filter(placed, lambda p: F.getbit(p["cells"], i) == 1), c, lambda s, p: _add(s, -p["n"], p["key"])))).alias("cells"),
            F.concat(state["found"], found).alias("found"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<n:int,key:bigint>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, take_out,
                       lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), s["found"]))


def _difference(a: Column, b: Column) -> Column:
    """Number of digests in one of two small lists only."""
    tries = [F.array_size(peel(sketch(a, w), sketch(b, w), w, r)) for w, r in ((WIDTH, ROUNDS), (LARGER, 2 * ROUNDS))]
    return F.when(a == b, F.lit(0)).otherwise(F.coalesce(*tries, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))))


def deal(digests: Column, ways: Column) -> Column:
    """The digests in ways * ways lists by hash, split in two steps."""
    def split(items: Column, bit: int) -> Column:
        return F.transform(F.sequence(F.lit(0), ways - 1), lambda i: F.filter(items, lambda d: F.pmod(F.shiftrightunsigned(d, bit), ways) == i))

    return F.flatten(F.transform(split(digests, 42), lambda part: split(part, 50)))


def _difference_larger(a: Column, b: Column) -> Column:
    """Number of digests in one of two lists of any length only, by sketches that grow with them."""
    ways = F.greatest(F.lit(1), F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(2.0 * PER_SKETCH))).cast("int"))
    return let(ways, lambda w: F.aggregate(F.zip_with(deal(a, w), deal(b, w), _difference), F.lit(0), lambda s, d: s + d))


def likeness(a: Column, b: Column, a_digests: Column | None = None, b_digests: Column | None = None) -> Column:
    """Shared digests over all digests of two documents, 0 to 1, from their fingerprints.

    Two empty documents are alike.  Fingerprints too small for the difference give null,
    or, if the documents' digests are at hand, the likeness that larger sketches find.
    """
    total = F.aggregate(F.concat(a, b), F.lit(0), lambda s, c: s + c["n"]) / 3
    differ = F.array_size(peel(a, b))
    if a_digests is not None:
        differ = F.coalesce(differ, _difference_larger(a_digests, b_digests))
    return let(F.struct(total.alias("total"), differ.alias("differ")), lambda x: F.when(x["total"] == 0, F.lit(1.0)).otherwise(
        (x["total"] - x["differ"]) / (x["total"] + x["differ"])))
