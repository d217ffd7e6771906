"""Document fingerprints by winnowing, in built-in column functions only.

A word of up to eight characters is one piece. A longer run without white space has
a piece of eight characters at each of its positions, so that passages match at any
offset, also in languages that don't part words.
Every run of ``GRAM`` pieces is hashed, and of each ``WINDOW`` hashes in a row
the least is kept, the rightmost of equals. Texts that share ``GRAM + WINDOW - 1``
pieces in a row therefore share a fingerprint, and its position says where.

A hash and its position are packed into one number, the hash above the position
counted downwards, so that the least number is the least hash, furthest right.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 4, 8
PIECE = r"(?=(\S{1,8}))(?:\S(?=\S{8})|\S+)"
_BITS = 31
_LAST = (1 << _BITS) - 1


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _ahead(values: Column, i: Column, n: int) -> list[Column]:
    return [F.get(values, i + j) for j in range(1, n)]


def packed(text: Column) -> Column:
    """The chosen hashes of a text with their positions, as packed numbers. Null
    and blank texts have none; texts of fewer pieces than a run have one."""
    pieces = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1)), lambda x: F.xxhash64(x))

    def grams(hashes: Column) -> Column:
        def pack(x: Column, i: Column) -> Column:
            gram = F.shiftrightunsigned(F.xxhash64(x, *_ahead(hashes, i, GRAM)), 64 - _BITS)
            return F.shiftleft(gram, _BITS).bitwiseOR(F.lit(_LAST) - i)
        return F.slice(F.transform(hashes, pack), 1, F.greatest(F.size(hashes) - GRAM + 1, F.lit(1)))

    def least(values: Column) -> Column:
        lowest = F.transform(values, lambda x, i: F.least(x, *_ahead(values, i, WINDOW)))
        return F.array_distinct(F.slice(lowest, 1, F.greatest(F.size(values) - WINDOW + 1, F.lit(1))))

    return _with(_with(pieces, grams), least)


def positions(prints: Column) -> Column:
    """Packed numbers as ``(hash, position)``, counted in pieces from 0."""
    return F.transform(prints, lambda x: F.struct(
        F.shiftright(x, _BITS).alias("hash"), (F.lit(_LAST) - x.bitwiseAND(_LAST)).alias("position")))


def hashes(prints: Column) -> Column:
    """The distinct hashes alone, in order of their first position."""
    return F.array_distinct(F.transform(prints, lambda x: F.shiftright(x, _BITS)))


def as_text(hashes: Column) -> Column:
    """Hashes as one string of hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda x: F.hex(x)), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of two texts' hashes that both have, from 0 to 1; 1 for two
    texts without any."""
    return _with(F.size(F.array_intersect(a, b)), lambda both: F.coalesce(
        F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0)))
