"""Document fingerprints that add up: a homomorphic hash of a text's multiset of passages.

Each passage hashes to a wide vector and a text's fingerprint is the sum of its passages'
vectors, lane by lane, modulo a power of two. The order of passages does not matter, and a
fingerprint follows an edit without reading the text again: add the new passages' vectors
and take away the old ones'.

The first 64 lanes count the passages whose hash has that bit set. Bits of different
passages are independent, so the squared difference of two fingerprints there estimates how
many passages the texts do not share. Eight further lanes sum 16-bit parts of a second hash,
which tells apart texts whose counts agree. The last lane counts passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, PARTS = 64, 8
LANE = 1 << 16
COUNT_LANE = 1 << 32
#: Passages end at a line break or at the end of a sentence, so that a long paragraph has several.
PASSAGE_END = "[\\n\\r]+|[.!?]+\\s+"


def _modulo(lanes: Column) -> Column:
    return F.transform(lanes, lambda x, i: F.pmod(x, F.when(i == BITS + PARTS, F.lit(COUNT_LANE)).otherwise(F.lit(LANE))))


def passages(text: Column) -> Column:
    """The passages of a text without surrounding blanks; none for a null or blank text."""
    cut = F.transform(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: F.trim(p))
    return F.filter(cut, lambda p: p != "")


def passage_hashes(text: Column) -> Column:
    """A 64-bit hash for each passage of a text."""
    return F.transform(passages(text), lambda p: F.xxhash64(p))


def summed(hashes: Column) -> Column:
    """The fingerprint of a multiset of passage hashes: an array of lanes.

    Use it on a column of hashes, not on the expression that makes them, which would
    otherwise run once for each lane.
    """
    low, zero = F.lit(0x0000000100000001), F.lit(0).cast("long")

    def bit_pair(i: int) -> Column:
        """Counts of bits i and i + 32, in the halves of one number."""
        return F.aggregate(hashes, zero, lambda total, h: total + F.shiftrightunsigned(h, i).bitwiseAND(low))

    def part(i: int) -> Column:
        """Sum of the i-th 16-bit part of two further hashes."""
        return F.aggregate(hashes, zero, lambda total, h: total + F.shiftrightunsigned(F.xxhash64(h, F.lit(i // 4)), 16 * (i % 4)).bitwiseAND(F.lit(LANE - 1)))

    packed = F.array(*map(bit_pair, range(BITS // 2)))
    counts = F.concat(
        F.transform(packed, lambda p: p.bitwiseAND(F.lit(COUNT_LANE - 1))), F.transform(packed, lambda p: F.shiftrightunsigned(p, 32)),
    )
    return _modulo(F.concat(counts, F.array(*map(part, range(PARTS))), F.array(F.size(hashes).cast("long"))))


def with_added(fingerprint: Column, added: Column) -> Column:
    """The fingerprint after the passages of ``added``, itself a fingerprint, join the text."""
    return _modulo(F.zip_with(fingerprint, added, lambda a, b: a + b))


def with_removed(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint after the passages of ``removed`` leave the text."""
    return _modulo(F.zip_with(fingerprint, removed, lambda a, b: a - b))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, four for each lane and eight for the count."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x, i: F.lpad(F.hex(x), F.when(i == BITS + PARTS, 8).otherwise(4), F.lit("0"))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of passages that two texts have in common, from 0 to 1; 1 for two empty texts."""
    n_a, n_b = F.element_at(a, -1), F.element_at(b, -1)
    # Each differing passage moves a lane by half a step up or down from the mean.
    apart = F.zip_with(F.slice(a, 1, BITS), F.slice(b, 1, BITS), lambda x, y: F.pmod(x - y + LANE // 2, F.lit(LANE)) - LANE // 2)
    squares = F.aggregate(apart, F.lit(0.0), lambda s, d: s + F.pow(d * 2.0 - (n_a - n_b), F.lit(2.0)))
    share = 1 - squares / BITS / F.greatest(n_a + n_b, F.lit(1))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))


def version_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprint texts, their edited versions and another text to compare with.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``other``; further columns are
    ignored. Null texts count as empty. Returns one row for each input row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints as text, ``near_edited`` and
    ``near_next``, the likeness of the text to its edited version and to the other text.
    """
    hashed = versions.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        *[passage_hashes(F.col(c)).alias(c) for c in ("text", "edited", "other")],
    )
    lanes = hashed.select("doc_id", "n_chars", "edited_sha256", *[summed(F.col(c)).alias(c) for c in ("text", "edited", "other")])
    return lanes.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("other")).alias("near_next"),
    )
