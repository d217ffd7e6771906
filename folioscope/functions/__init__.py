"""Column rules: ``Column -> Column`` functions built from Spark expressions."""

from folioscope.functions.text import strip, is_blank, norm_text, alnum_upper, first_author
from folioscope.functions.numeric import num, to_count, null_outside, r2
from folioscope.functions.isbn import clean_isbn, preferred_isbn, isbn_stem, book_key
from folioscope.functions.publisher import canonical_publisher, uk_publisher_flag
from folioscope.functions.readers import age_group, extract_country, uk_country_flag
from folioscope.functions.scores import rating_gap, book_category, engagement_score, flag_text
from folioscope.functions.dates import publication_year

__all__ = [
    "strip", "is_blank", "norm_text", "alnum_upper", "first_author",
    "num", "to_count", "null_outside", "r2",
    "clean_isbn", "preferred_isbn", "isbn_stem", "book_key",
    "canonical_publisher", "uk_publisher_flag",
    "age_group", "extract_country", "uk_country_flag",
    "rating_gap", "book_category", "engagement_score", "flag_text",
    "publication_year",
]
