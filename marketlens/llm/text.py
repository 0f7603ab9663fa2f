"""Small text helpers shared by the operators: words, and splits by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words.
WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.size(F.split(bare, "[ \\t\\n\\x0B\\f\\r]+")).cast("long")
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.lit(0).cast("long")).otherwise(words)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable split of the rows."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(modulus))


def seeded_sample(rows: DataFrame, seed: int, size: int, n_rows: int) -> DataFrame:
    """At most ``size`` rows, the first ones by seeded hash of ``doc_id``.

    Of ``n_rows`` rows, about four times ``size`` pass to the final sort, so
    that the one task that ends it holds no more as the table grows.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    share = min(1.0, 4 * size / max(1, n_rows))
    return rows.where(order / 2.0**64 + 0.5 <= share).orderBy(order, "doc_id").limit(size)
