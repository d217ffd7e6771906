"""ISBN normalization and catalog keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions._col import as_col
from folioscope.functions.text import alnum_upper, is_blank


def clean_isbn(c) -> Column:
    """Uppercase, keep only A-Z0-9, and accept the result only at 10 or 13
    characters. No checksum is tested, so letters pass."""
    lengths = "|".join(f"[A-Z0-9]{{{n}}}" for n in settings.ISBN_LENGTHS)
    return F.nullif(F.regexp_extract(alnum_upper(c), f"^({lengths})$", 1), F.lit(""))


def preferred_isbn(isbn13_clean, isbn_clean) -> Column:
    """The cleaned ISBN-13 when valid, else the cleaned ISBN-10 column."""
    return F.coalesce(as_col(isbn13_clean), as_col(isbn_clean))


def isbn_stem(c) -> Column:
    """Twelve-character stem shared by the ISBN-10 and ISBN-13 of one book:
    the first 12 characters of a 13-character ISBN, else '978' followed by
    the first 9 characters."""
    c = as_col(c)
    return F.when(F.length(c) == 13, F.substring(c, 1, 12)).when(
        c.isNotNull(), F.concat(F.lit("978"), F.substring(c, 1, 9))
    )


def book_key(isbn_pref, title, authors) -> Column:
    """The preferred ISBN, else a composite ``COMP_<title>_<author>`` key made
    from uppercase alphanumerics of the title (30 chars) and of the author
    text before the first comma (20 chars); null when title or authors is
    blank."""
    title, authors = as_col(title), as_col(authors)
    t = F.substring(alnum_upper(title), 1, settings.COMPOSITE_TITLE_CHARS)
    a = F.substring(
        alnum_upper(F.substring_index(authors, ",", 1)), 1, settings.COMPOSITE_AUTHOR_CHARS
    )
    composite = F.when(
        ~(is_blank(title) | is_blank(authors)),
        F.concat(F.lit(settings.COMPOSITE_PREFIX), t, F.lit("_"), a),
    )
    return F.coalesce(as_col(isbn_pref), composite)
