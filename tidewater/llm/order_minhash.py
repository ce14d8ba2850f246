"""Document fingerprints by order min-hashing: alike only if texts share passages in the same order.

Every pair of neighbouring words gets the number of its occurrence in the text, so
a repeated pair counts as often as it occurs. A hash ranks the numbered pairs; the
smallest are selected, put back into text order, and hashed in twos. Two texts share
such a hash where the same selected pairs follow each other, which moves with edit
distance and not only with the vocabulary.

Everything is array functions on one row: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words end at ASCII white space; text without any is cut into pieces of 24 characters.
WORD = r"[^\x20\x09-\x0D]{1,24}"
PLACE_BITS = 27
PLACE = 2**PLACE_BITS - 1
NAME = 2**36 - 1


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item and the next; the last one's next is null."""
    return bind(items, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), join))


def numbered(ordered: Column) -> Column:
    """Hashes of (pair, occurrence) with their places, from pair hashes sorted together with their places."""
    def name(item: Column) -> Column:
        return F.shiftrightunsigned(item, PLACE_BITS)

    def number(x: Column) -> Column:
        firsts = F.filter(F.transform(x, lambda item, k: F.when((k == 0) | (name(item) != name(F.get(x, k - 1))), k)),
                          lambda k: k.isNotNull())
        return F.flatten(neighbours(firsts, lambda a, b: F.transform(
            F.slice(x, a + 1, F.coalesce(b, F.size(x)) - a),
            lambda item, k: F.xxhash64(name(item), k).bitwiseAND(~PLACE).bitwiseOR(item.bitwiseAND(PLACE)))))

    return bind(ordered, number)


def order_signature(text: Column, selected: int = 64) -> Column:
    """The fingerprint as an array of up to ``selected`` 32-bit hashes in text order; empty without words.

    Null counts as empty. A text of one word has one hash.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    pairs = neighbours(words, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(pairs, lambda pair, k: pair.bitwiseAND(~PLACE).bitwiseOR(k.cast("long").bitwiseAND(PLACE)))
    least = F.slice(F.sort_array(numbered(F.sort_array(placed))), 1, selected)
    in_order = F.sort_array(F.transform(least, lambda x: F.shiftleft(x.bitwiseAND(PLACE), 36).bitwiseOR(
        F.shiftrightunsigned(x, PLACE_BITS).bitwiseAND(NAME))))
    return neighbours(in_order, lambda a, b: F.xxhash64(a.bitwiseAND(NAME), b.bitwiseAND(NAME)).bitwiseAND(2**32 - 1))


def signature_text(signature: Column) -> Column:
    """A signature as lower-case hex digits, eight for each hash."""
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two signatures have in common, 0 to 1; two empty ones are alike."""
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / either)


def add_signature(docs: DataFrame, text_col: str = "text", signature_col: str = "signature",
                  selected: int = 64) -> DataFrame:
    """``docs`` with the signature of ``text_col``; every row is judged on its own."""
    return docs.withColumn(signature_col, order_signature(F.col(text_col), selected))
