"""Document fingerprints by winnowing.

A text is read as lower-cased words. Every run of ``GRAM`` words is hashed, and
of every ``WINDOW`` neighbouring hashes the smallest is kept, the rightmost one
of equals. Two texts that share a run of ``GRAM + WINDOW - 1`` words therefore
share at least one kept hash, and the kept positions tell where.

Only Spark SQL functions are used. A text of fewer than ``GRAM`` words has one
hash of all of them; a null, empty or wordless text has no marks. Equal texts
have equal fingerprints; the likeness of two texts without marks is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a hashed run, and neighbouring hashes of which one is kept.
GRAM, WINDOW = 3, 6
NOT_WORD = r"[^\p{L}\p{N}]+"
_LOW = 2**32 - 1


def add_marks(df: DataFrame, text: str, into: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add the kept hashes of ``text`` with their positions, one number for each mark
    in reading order (see ``hash_of`` and ``position_of``)."""
    words, hashes = F.col("_words"), F.col("_hashes")
    n, m = F.size(words), F.size(hashes)
    run = lambda i: F.xxhash64(*[words[i + k] for k in range(gram)])
    # The hash is above, the position counts down below it: of equal hashes the rightmost is least.
    pack = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32).bitwiseOR(F.lit(_LOW) - i)
    few = F.transform(F.array(F.lit(0)), lambda i: pack(F.xxhash64(F.array_join(words, " ")), i))
    many = F.transform(F.sequence(F.lit(0), n - gram), lambda i: pack(run(i), i))
    least = F.transform(F.sequence(F.lit(0), m - window), lambda i: F.least(hashes[i], *[hashes[i + k] for k in range(window)]))
    return (
        df.withColumn("_words", F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), lambda x: x != ""))
        .withColumn("_hashes", F.when(n >= gram, many).when(n > 0, few).otherwise(F.array().cast("array<bigint>")))
        .withColumn(into, F.array_distinct(F.when(m > window, least).when(m > 0, F.array(F.array_min(hashes))).otherwise(hashes)))
        .drop("_words", "_hashes")
    )


def hash_of(mark: Column) -> Column:
    return F.shiftright(mark, 32)


def position_of(mark: Column) -> Column:
    """The place of a mark's first word in its text, from 0."""
    return F.lit(_LOW) - mark.bitwiseAND(F.lit(_LOW))


def hashes(marks: Column) -> Column:
    """The different hashes of a text's marks."""
    return F.array_distinct(F.transform(marks, hash_of))


def as_text(found: Column) -> Column:
    """A fingerprint as one string: its hashes in hexadecimal, in reading order."""
    return F.array_join(F.transform(found, F.hex), "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two texts that both have, from 0 to 1."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)
