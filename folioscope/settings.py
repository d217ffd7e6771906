"""Business rules and default thresholds shared by the operators.

Values here must stay as listed: they define what the reports mean.
"""

# Text values that the delimited-file readers treat as missing, in addition
# to an empty field (the usual spreadsheet / dataframe missing-value tokens).
MISSING_TOKENS = (
    "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Publisher canonicalization: ordered (substrings of the uppercased raw name,
# canonical name). The first rule with any substring hit wins.
PUBLISHER_RULES = (
    (("PENGUIN",), "PENGUIN"),
    (("BLOOMSBURY",), "BLOOMSBURY"),
    (("HARPER",), "HARPERCOLLINS"),
    (("MACMILLAN",), "MACMILLAN"),
    (("ORION",), "ORION"),
    (("FABER",), "FABER"),
    (("RANDOM HOUSE", "RANDOMHOUSE"), "RANDOM HOUSE"),
)

# Keywords whose presence in the uppercased canonical publisher marks a UK publisher.
UK_PUBLISHER_KEYWORDS = (
    "PENGUIN", "BLOOMSBURY", "HARPERCOLLINS", "MACMILLAN", "ORION", "FABER",
    "CANONGATE", "HACHETTE UK",
)

# Countries (uppercased last location token) counted as the United Kingdom.
UK_COUNTRIES = ("UK", "UNITED KINGDOM", "ENGLAND", "SCOTLAND", "WALES")

# Reader age bands: (exclusive upper bound, label); ages at or above the last
# bound fall in OLDEST_AGE_GROUP, a missing age in UNKNOWN.
AGE_BANDS = ((26, "18-25"), (36, "26-35"), (51, "36-50"), (66, "51-65"))
OLDEST_AGE_GROUP = "66+"
UNKNOWN = "Unknown"

# Valid ranges (inclusive).
CATALOG_RATING_RANGE = (0.0, 5.0)
PAGE_RANGE = (10.0, 2000.0)
AGE_RANGE = (10.0, 100.0)

# ISBN lengths accepted after normalization.
ISBN_LENGTHS = (10, 13)
# Composite key parts: title and first-author prefix lengths.
COMPOSITE_TITLE_CHARS = 30
COMPOSITE_AUTHOR_CHARS = 20
COMPOSITE_PREFIX = "COMP_"

# Community rating support.
MIN_COMMUNITY_VOTES = 10
MIN_SEGMENT_VOTES = 5
COMMUNITY_SCALE_DIVISOR = 2.0

# Book categories.
HIGH_RATING = 4.0
LOW_RATING = 3.0
POPULAR_REVIEWS = 500
HIDDEN_GEM = "Hidden Gem"
POPULAR_FAVORITE = "Popular Favorite"
UNDERPERFORMER = "Underperformer"
AVERAGE = "Average"
NO_CATEGORY = "No Category"

# Hidden-gems report (stricter than the category).
GEM_MIN_RATING = 4.0
GEM_MAX_REVIEWS = 500
GEM_MIN_VOTES = 20

# Rating-gap reports.
GAP_THRESHOLD = 0.5
TOP_N = 10
