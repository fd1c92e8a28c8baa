"""Document fingerprints: sums of hashed paragraphs that can be updated and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One hash feeds two words of the sum, and each word holds two lanes of 8 random bits.
HASHES = 16
_WORDS = 2 * HASHES
_HALVES = 0x000000FF000000FF
#: Words are summed modulo this power of two, so the lower lane wraps at 2**32 and the upper one at 2**30.
MODULUS = 1 << 62
_MEAN = 0xFF / 2
#: A sentence or what a line has left, at most 16 words.
PARAGRAPH = r"\S+(?:[^\S\n]+\S+){0,15}?(?:(?<=[.!?])(?=\s)|(?=\s*\n)|\s*$)|\S+(?:[^\S\n]+\S+){0,15}"
#: Documents are dealt to RANGES ranges of ids: fewer if each would hold less than
#: MIN_RANGE_DOCS documents, and more if each would hold over MAX_RANGE_DOCS.
RANGES = 4096
MIN_RANGE_DOCS = 16
MAX_RANGE_DOCS = 1 << 16
#: The bounds of the ranges come from about this many ids for each.
IDS_PER_RANGE = 64


def paragraph_sum(text: Column) -> Column:
    """The fingerprint of a text: how many paragraphs it has, then the words of their sum.

    Each paragraph is hashed to a wide vector, and the vectors are added modulo
    a power of two. So order does not matter, and inserting or deleting a
    paragraph takes one addition or subtraction for each word.
    """
    names = [f"w{n}" for n in range(_WORDS)]
    zero = F.lit(0).cast("long")

    def add(total: Column, paragraph: Column) -> Column:
        words = []
        for k in range(HASHES):
            bits = F.xxhash64(F.lit(k), paragraph)
            words += [bits.bitwiseAND(F.lit(_HALVES)), F.shiftrightunsigned(bits, 16).bitwiseAND(F.lit(_HALVES))]
        sums = [(total[n] + w).bitwiseAND(F.lit(MODULUS - 1)).alias(n) for n, w in zip(names, words)]
        return F.struct((total["n"] + 1).alias("n"), *sums)

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)),
        F.struct(zero.alias("n"), *[zero.alias(n) for n in names]),
        add,
        lambda total: F.array(total["n"], *[total[n] for n in names]),
    )


def with_paragraphs(print_: Column, change: Column) -> Column:
    """The fingerprint of a text after it gets the paragraphs whose sum is ``change``."""
    return F.zip_with(print_, change, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS - 1)))


def without_paragraphs(print_: Column, change: Column) -> Column:
    """The fingerprint of a text after it loses the paragraphs whose sum is ``change``."""
    return F.zip_with(print_, change, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS - 1)))


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda w: F.lpad(F.hex(w), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are, from 0 to 1, judged by their fingerprints alone.

    Lanes without their mean act as random projections of the two sets of
    paragraphs, so their correlation estimates the share that both have. Sums
    of long texts wrap, but what is left without the mean is small and is found
    again, unless one paragraph occurs more than four million times.
    """

    def lanes(print_: Column) -> Column:
        mean = print_[0] * _MEAN

        def centred(lane: Column, size: int) -> Column:
            return lane - mean - F.rint((lane - mean) / size) * size

        return F.flatten(
            F.transform(
                F.slice(print_, 2, _WORDS),
                lambda w: F.array(
                    centred(w.bitwiseAND(F.lit(0xFFFFFFFF)), 1 << 32), centred(F.shiftright(w, 32), MODULUS >> 32)
                ),
            )
        )

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    a, b = lanes(one), lanes(other)
    length = F.sqrt(dot(a, a) * dot(b, b))
    estimate = F.when(length > 0, F.least(F.greatest(dot(a, b) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(estimate)


def ranges_of(place: Column, bounds: list[int]) -> Column:
    """The range that holds each place, by binary search; range n starts at ``bounds[n]``."""
    starts = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))])

    def step(at: Column, size: Column) -> Column:
        ahead = at + size
        return F.when((ahead < len(bounds)) & (F.try_element_at(starts, ahead + 1) <= place), ahead).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def range_bounds(places: DataFrame) -> list[int]:
    """Where ranges of about equally many rows of ``place`` start, in ascending order.

    Their number grows with the rows. Bounds only decide which task does what,
    so beyond IDS_PER_RANGE rows for each range a share of the places, chosen by
    hash, is enough to set them.
    """
    n, least = places.agg(F.count("*"), F.min("place")).first()
    if not n:
        return [0]
    ranges = max(min(RANGES, n // MIN_RANGE_DOCS), -(-n // MAX_RANGE_DOCS), 1)
    step = max(1, n // (ranges * IDS_PER_RANGE))
    shares = [k / ranges for k in range(ranges)]
    found = places.where(F.pmod(F.xxhash64("place"), F.lit(step)) == 0)
    at = found.agg(F.percentile_approx("place", shares, max(100_000, 16 * ranges))).first()[0]
    return sorted({least, *(at or [])})


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows with their place, and a window in which each row is followed by the next document.

    Documents are dealt to ranges of ids of about equal size, so that they move
    once and no task orders them all. The first document of each range also
    goes to the range before it as a ``guest``, and the very first to the last.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    bounds = range_bounds(rows.select("place"))
    own = F.col("own")
    first = F.element_at(F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>"), own + 1) == F.col("place")
    home = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    before = F.struct(((own + len(bounds) - 1) % len(bounds)).alias("range"), F.lit(True).alias("guest"))
    dealt = (
        rows.withColumn("own", ranges_of(F.col("place"), bounds))
        .withColumn("at", F.explode(F.when(first, F.array(home, before)).otherwise(F.array(home))))
        .select("doc_id", "place", "text", "at.range", "at.guest")
    )
    return dealt, Window.partitionBy("range").orderBy("guest", "place", "text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (doc_id, text), an edit of it and its successor.

    The edit replaces the last half of the characters by the start of the next
    document in order of doc_id; the last document is followed by the first.
    ``near_edited`` and ``near_next`` say how alike the fingerprints are.

    A NULL text is empty; empty texts share one fingerprint. Rows with equal
    ids follow each other in order of their texts; a NULL id comes first. No
    rows give no rows. Other columns are ignored.
    """
    rows, order = with_next_text(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        rows.withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("print", paragraph_sum(F.col("text")))
        .withColumn("next_print", F.lead("print").over(order))
        .where("NOT guest")
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half)))
        .select("doc_id", "n_chars", "print", "next_print", F.sha2("edited", 256).alias("edited_sha256"),
                paragraph_sum(F.col("edited")).alias("edited_print"))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
