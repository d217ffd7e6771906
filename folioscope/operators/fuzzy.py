"""Fuzzy title matching of catalog books to exchange listings.

A catalog book and an exchange listing match when their normalized first
authors are equal and non-empty and their normalized titles have a
similarity ``1 - levenshtein / longer length`` of at least 0.85.

A title that an exchange listing has too is settled by an equi-join, as no match is
better. The others are compared with few titles of their author, by filters that lose
no match:

* An exchange title is cut into one piece more than a match can have edits. So a
  match holds one of the pieces unchanged, with ``i`` edits before the ``i``-th (from
  0) and the rest after it, which fixes where the piece may stand. The join is on
  author and piece.
* An edit changes the numbers of letters by two at most. Each title has a bit for the
  first, second, ... letter of a kind, and two titles may differ in two bits an edit.

Both sides are reduced to distinct (author, title) values first, so
repeated listings and repeated catalog titles are compared once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions import first_author, norm_text
from folioscope.sources.workspace import materialize

MIN_SIMILARITY = 0.85
#: Kinds of letters that are counted, about equally frequent, and the most counted of each.
KINDS = (("a", "e", "i", "o", "r", "n", "l", "s"), ("t", "u", "dg", "hk", "mp", "cv", "byw", "fjqxz"))
MOST_OF_KIND = 8


def _letter_bits(text: str, kinds: tuple[str, ...]) -> Column:
    """For each kind, as many bits as the text has letters of it."""
    def bits(i: int, letters: str) -> Column:
        count = F.length(text) - F.length(F.translate(text, letters, ""))
        full = F.expr(f"shiftleft(1L, {MOST_OF_KIND}) - 1")
        some = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.least(count, F.lit(MOST_OF_KIND - 1))) - 1
        return F.shiftleft(F.when(count >= MOST_OF_KIND, full).otherwise(some), i * MOST_OF_KIND)

    return reduce(Column.bitwiseOR, (bits(i, letters) for i, letters in enumerate(kinds)))


def _with_letters(titles: DataFrame) -> DataFrame:
    return titles.withColumns({f"letters_{i}": _letter_bits("tn", kinds) for i, kinds in enumerate(KINDS)})


def _most_edits_of(length: str) -> str:
    """SQL: the most edits in any match of a title of this length."""
    return f"(({length} * 100 div 85) * 15 div 100)"


def _piece_length(length: str) -> str:
    return f"({length} div ({_most_edits_of(length)} + 1))"


def _pieces(exchange: DataFrame) -> DataFrame:
    """The pieces of titles that can have edits: their number and place."""
    cut = exchange.withColumn("size", F.expr(_piece_length("n"))).where(F.expr(f"{_most_edits_of('n')} > 0"))
    return cut.withColumn("i", F.explode(F.expr(f"sequence(0L, {_most_edits_of('n')})"))).select(
        "author", "eid", F.col("n").alias("en"), "i", (F.col("i") * F.col("size")).alias("e_at"),
        F.expr("substr(tn, int(i * size) + 1, int(size))").alias("piece"),
        *(F.col(f"letters_{i}").alias(f"e_letters_{i}") for i in range(len(KINDS))))


def _substrings(catalog: DataFrame) -> DataFrame:
    """All substrings as long as pieces of titles of a similar length."""
    sizes = F.expr(f"array_distinct(transform(sequence((n * 85 + 99) div 100, n * 100 div 85), l -> {_piece_length('l')}))")
    sized = catalog.where("n >= 6").withColumn("size", F.explode(sizes)).where("size between 1 and n")
    return sized.withColumn("c_at", F.explode(F.expr("sequence(0L, n - size)"))).select(
        "author", "cid", F.col("n").alias("cn"), "c_at", F.expr("substr(tn, int(c_at) + 1, int(size))").alias("piece"),
        *(F.col(f"letters_{i}").alias(f"c_letters_{i}") for i in range(len(KINDS))))


def max_edits(longest):
    """Most edits a pair with this longer length can have and still reach
    the similarity bound: floor(0.15 * longest), in integer arithmetic."""
    pct = round((1 - MIN_SIMILARITY) * 100)
    return F.floor(longest * pct / 100).cast("int")


def bounded_levenshtein(left: str, right: str, tau, bands: int = 12):
    """Edit distance when it is at most ``tau``, else -1.

    Spark's thresholded Levenshtein runs in a band around the diagonal and
    stops as soon as the threshold is exceeded, which is much cheaper for
    the many candidate pairs that are far apart. Thresholds are literals,
    so each pair uses the smallest power-of-two band at or above its own
    ``tau`` and the result is then checked against ``tau``."""
    expr = F.when(tau <= 0, F.levenshtein(left, right, 0))
    for b in range(bands):
        expr = expr.when(tau <= 2 ** b, F.levenshtein(left, right, 2 ** b))
    d = expr.otherwise(F.levenshtein(left, right))
    return F.when((d >= 0) & (d <= tau), d).otherwise(F.lit(-1))


def near_pairs(catalog: DataFrame, exchange: DataFrame) -> DataFrame:
    """``(cid, eid)`` of titles of one author that may match with edits; few others.

    Pieces take far more room than the tables they are cut from, so they are sorted
    and merged and never sent whole to every task."""
    edits = F.floor(F.greatest("cn", "en") * 15 / 100)
    shift = F.col("c_at") - F.col("e_at")
    differing = reduce(Column.__add__, (
        F.bit_count(F.col(f"c_letters_{i}").bitwiseXOR(F.col(f"e_letters_{i}"))) for i in range(len(KINDS))))
    return _substrings(_with_letters(catalog)).join(
        _pieces(_with_letters(exchange)).hint("merge"), ["author", "piece"]).where(
        (F.abs(shift) <= F.col("i")) & (F.abs(F.col("cn") - F.col("en") - shift) <= edits - F.col("i"))
        & (differing <= 2 * edits)).select("cid", "eid").distinct()


def title_matches(catalog_side: DataFrame, exchange_side: DataFrame) -> DataFrame:
    """Best exchange candidate ``m`` per distinct catalog (author, title).

    Distinct titles get compact ids, so the tables of pieces and pairs carry numbers
    rather than whole titles. Tables that feed several branches of the plan are
    written once, which also fixes the ids."""
    numbered = {"n": F.length("tn").cast("bigint"), "id": F.monotonically_increasing_id()}
    ex = materialize(exchange_side.groupBy("author", "tn").agg(
        F.min(F.struct("isbn", "book_title")).alias("best")).withColumns(numbered).withColumnRenamed("id", "eid"), "exchange_titles")
    cat = materialize(catalog_side.select("author", "tn").distinct().join(
        ex.select("author", "tn", "best"), ["author", "tn"], "left").withColumns(numbered).withColumnRenamed("id", "cid"), "catalog_titles")
    pairs = near_pairs(cat.where("best is null").drop("best"), ex)
    texts = pairs.join(cat.select("cid", "author", F.col("tn").alias("ctn")), "cid").join(
        ex.select("eid", F.col("tn").alias("etn"), "best"), "eid")
    longest = F.greatest(F.length("ctn"), F.length("etn"))
    scored = texts.withColumn("_d", bounded_levenshtein("ctn", "etn", max_edits(longest))).where("_d >= 0")
    scored = scored.withColumn("similarity", 1.0 - F.col("_d") / longest).where(F.col("similarity") >= MIN_SIMILARITY)
    near = scored.groupBy("author", F.col("ctn").alias("tn")).agg(F.min(F.struct(
        (-F.col("similarity")).alias("neg_sim"), F.col("best.isbn").alias("isbn"), F.col("best.book_title").alias("book_title"))).alias("m"))
    equal = cat.where("best is not null").select("author", "tn", F.struct(
        F.lit(-1.0).alias("neg_sim"), F.col("best.isbn").alias("isbn"), F.col("best.book_title").alias("book_title")).alias("m"))
    return equal.unionByName(near)


def fuzzy_title_match(books: DataFrame, exchange_clean: DataFrame) -> DataFrame:
    """Per catalog book_key: its best exchange listing with similarity >= 0.85."""
    cat = books.where(F.col("title").isNotNull() & F.col("authors").isNotNull()).select(
        "book_key", norm_text(first_author("authors")).alias("author"), norm_text("title").alias("tn")
    ).where(F.col("author") != "")
    ex = exchange_clean.where(F.col("book_title").isNotNull() & F.col("book_author").isNotNull()).select(
        "isbn", "book_title", norm_text("book_author").alias("author"), norm_text("book_title").alias("tn")
    ).where(F.col("author") != "")
    cat = materialize(cat, "catalog_side")
    return cat.join(title_matches(cat, ex), ["author", "tn"]).select(
        "book_key",
        F.col("m.isbn").alias("exchange_isbn"),
        F.col("m.book_title").alias("exchange_title"),
        (-F.col("m.neg_sim")).alias("similarity"),
    )
