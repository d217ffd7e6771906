"""DuckDB SQL that states what the core queries return.

Each ``*_SQL`` constant is a self-contained query over the raw tables
registered as views under their own names (catalog_books, exchange_books,
reader_profiles, reader_ratings). The test suite runs them in DuckDB and
compares the results with the Spark operators, which are written
independently with the DataFrame API.

Dialect notes: DuckDB's ``regexp_replace`` needs the 'g' flag to replace
every match; RE2's ``\\s`` is ASCII-only, so Unicode white space is spelled
out as ``[\\t-\\r\\x{85}\\p{Z}]``; half-to-even rounding is ``round_even``;
sums are cast back to BIGINT.
"""

WS = r"[\t-\r\x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def alnum(x: str) -> str:
    return f"regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g')"


def clean(x: str) -> str:
    return f"CASE WHEN length({alnum(x)}) IN (10, 13) THEN {alnum(x)} END"


def num(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    pat = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return (
        f"(CASE WHEN regexp_matches({s}, '{pat}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_matches({x}, '^{WS}*$'))"


def stem(x: str) -> str:
    return f"(CASE WHEN length({x}) = 13 THEN substr({x}, 1, 12) WHEN {x} IS NOT NULL THEN '978' || substr({x}, 1, 9) END)"


CANONICAL = f"""CASE WHEN publisher IS NULL THEN 'Unknown'
      WHEN contains(upper(publisher), 'PENGUIN') THEN 'PENGUIN'
      WHEN contains(upper(publisher), 'BLOOMSBURY') THEN 'BLOOMSBURY'
      WHEN contains(upper(publisher), 'HARPER') THEN 'HARPERCOLLINS'
      WHEN contains(upper(publisher), 'MACMILLAN') THEN 'MACMILLAN'
      WHEN contains(upper(publisher), 'ORION') THEN 'ORION'
      WHEN contains(upper(publisher), 'FABER') THEN 'FABER'
      WHEN contains(upper(publisher), 'RANDOM HOUSE') OR contains(upper(publisher), 'RANDOMHOUSE') THEN 'RANDOM HOUSE'
      ELSE nullif({strip('publisher')}, '') END"""


def uk_flag(c: str) -> str:
    keys = ("PENGUIN", "BLOOMSBURY", "HARPERCOLLINS", "MACMILLAN", "ORION", "FABER", "CANONGATE", "HACHETTE UK")
    ors = " OR ".join(f"contains(upper({c}), '{k}')" for k in keys)
    return f"coalesce({ors}, false)"


CATALOG_CTES = f"""
cat_fields AS (
  SELECT book_id, title, authors, average_rating, publication_date, language_code,
         {clean('isbn')} AS isbn_clean, {clean('isbn13')} AS isbn13_clean,
         {num('average_rating')} AS goodreads_rating,
         coalesce(TRY_CAST(trunc({num('ratings_count')}) AS BIGINT), 0) AS goodreads_review_count,
         CASE WHEN {num('num_pages')} BETWEEN 10 AND 2000 THEN {num('num_pages')} END AS page_count,
         {CANONICAL} AS publisher
  FROM catalog_books
),
cat_keyed AS (
  SELECT *, coalesce(isbn13_clean, isbn_clean) AS isbn_pref,
         coalesce(coalesce(isbn13_clean, isbn_clean),
                  CASE WHEN NOT {blank('title')} AND NOT {blank('authors')}
                       THEN 'COMP_' || substr({alnum('title')}, 1, 30) || '_' || substr({alnum("split_part(authors, ',', 1)")}, 1, 20) END
         ) AS book_key,
         {uk_flag('publisher')} AS is_uk_publisher,
         coalesce(goodreads_rating BETWEEN 0 AND 5, false) AS rating_ok
  FROM cat_fields
),
cat_valid AS (SELECT * FROM cat_keyed WHERE book_key IS NOT NULL AND rating_ok),
cat_ranked AS (SELECT *, row_number() OVER (PARTITION BY book_key ORDER BY book_id) AS rn FROM cat_valid),
books AS (
  SELECT book_key, isbn_pref AS isbn, title, authors, goodreads_rating, goodreads_review_count,
         page_count, publication_date, publisher, language_code AS language, is_uk_publisher
  FROM cat_ranked WHERE rn = 1
)"""

EXPLICIT_CTE = f"""
explicit AS (
  SELECT user_id, isbn, rating, rated_at, received_at, {clean('isbn')} AS isbn_clean
  FROM reader_ratings WHERE rating > 0 AND {clean('isbn')} IS NOT NULL
)"""

COMMUNITY_CTES = EXPLICIT_CTE + """,
community AS (
  SELECT isbn_clean AS isbn, avg(rating) AS bc_rating_avg, count(*) AS bc_rating_count,
         stddev_samp(rating) AS bc_rating_stddev, quantile_cont(rating, 0.5) AS bc_rating_median,
         avg(rating) / 2 AS bc_rating_normalized
  FROM explicit GROUP BY isbn_clean HAVING count(*) >= 10
)"""

USERS_CTE = f"""
users AS (
  SELECT user_id, location,
         CASE WHEN {num('age')} BETWEEN 10 AND 100 THEN {num('age')} END AS age,
         coalesce(upper({strip("regexp_extract(location, '([^,]*)$', 1)")}), 'Unknown') AS country
  FROM reader_profiles
),
users_c AS (
  SELECT user_id, location, age,
         CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 26 THEN '18-25' WHEN age < 36 THEN '26-35'
              WHEN age < 51 THEN '36-50' WHEN age < 66 THEN '51-65' ELSE '66+' END AS age_group,
         country, coalesce(country IN ('UK', 'UNITED KINGDOM', 'ENGLAND', 'SCOTLAND', 'WALES'), false) AS is_uk
  FROM users
)"""

ENRICH_CTES = """
enriched AS (
  SELECT e.user_id, e.isbn, e.rating, e.isbn_clean, u.age_group, u.country, u.is_uk
  FROM explicit e LEFT JOIN users_c u ON e.user_id = u.user_id
),
demographic AS (
  SELECT isbn_clean AS isbn, age_group, avg(rating) AS rating_avg, count(*) AS rating_count
  FROM enriched WHERE age_group IS NOT NULL GROUP BY isbn_clean, age_group HAVING count(*) >= 5
)"""

ENRICHED_CTES = USERS_CTE + "," + EXPLICIT_CTE + "," + ENRICH_CTES

MASTER_CTES = CATALOG_CTES + "," + COMMUNITY_CTES + """,
master AS (
  SELECT b.book_key, b.isbn, b.title, b.authors, b.goodreads_rating, b.goodreads_review_count,
         b.page_count, b.publisher, b.is_uk_publisher,
         c.bc_rating_normalized AS bc_rating, c.bc_rating_count, c.bc_rating_stddev,
         c.bc_rating_normalized - b.goodreads_rating AS rating_gap,
         CASE WHEN c.bc_rating_normalized >= 4 AND b.goodreads_review_count < 500 THEN 'Hidden Gem'
              WHEN c.bc_rating_normalized >= 4 THEN 'Popular Favorite'
              WHEN c.bc_rating_normalized < 3 THEN 'Underperformer' ELSE 'Average' END AS book_category,
         CASE WHEN b.goodreads_review_count + 1 > 0
              THEN b.goodreads_rating * log10(b.goodreads_review_count + 1) END AS engagement_score
  FROM books b LEFT JOIN community c ON b.isbn = c.isbn
  WHERE b.is_uk_publisher OR c.bc_rating_count IS NOT NULL
)"""

CATALOG_KEYS_SQL = f"WITH {CATALOG_CTES} SELECT book_id, isbn_clean, isbn13_clean, isbn_pref, book_key FROM cat_keyed"

CLEAN_CATALOG_SQL = f"WITH {CATALOG_CTES} SELECT * FROM books"

CATALOG_REJECTS_SQL = f"""WITH {CATALOG_CTES}
SELECT k.book_id,
       CASE WHEN k.book_key IS NULL THEN 'no_key' WHEN NOT k.rating_ok THEN 'bad_rating' ELSE 'duplicate' END AS reason,
       k.book_key, k.average_rating AS raw_average_rating
FROM cat_keyed k LEFT JOIN (SELECT book_id FROM cat_ranked WHERE rn = 1) kept ON k.book_id = kept.book_id
WHERE kept.book_id IS NULL"""

CATALOG_QUARANTINE_SUMMARY_SQL = f"""WITH c AS ({CATALOG_REJECTS_SQL}), r AS (
  SELECT CASE WHEN rating IS NULL OR rating <= 0 THEN 'not_explicit' WHEN {clean('isbn')} IS NULL THEN 'bad_isbn' END AS reason
  FROM reader_ratings)
SELECT 'catalog' AS source, x AS reason, (SELECT count(*) FROM c WHERE reason = x) AS quarantined_rows
FROM (VALUES ('no_key'), ('bad_rating'), ('duplicate')) v(x)
UNION ALL SELECT 'ratings', x, (SELECT count(*) FROM r WHERE reason = x) FROM (VALUES ('not_explicit'), ('bad_isbn')) v(x)"""

PUBLISHER_CANONICAL_MAP_SQL = f"""WITH m AS (
  SELECT publisher AS raw_publisher, {CANONICAL} AS canonical_publisher, count(*) AS book_rows
  FROM catalog_books GROUP BY publisher)
SELECT raw_publisher, canonical_publisher, {uk_flag('canonical_publisher')} AS is_uk_publisher, book_rows FROM m"""

DISTINCT_PUBLISHERS_SQL = f"WITH {CATALOG_CTES} SELECT count(DISTINCT publisher) AS publisher_count FROM cat_valid"

CLEAN_EXCHANGE_BOOKS_SQL = f"""SELECT {clean('isbn')} AS isbn, isbn AS raw_isbn, book_title, book_author,
       year_of_publication, publisher
FROM exchange_books WHERE {clean('isbn')} IS NOT NULL"""

CLEAN_COMMUNITY_SQL = f"WITH {COMMUNITY_CTES} SELECT * FROM community"

ITEM_RATING_STATS_SQL = f"""WITH {EXPLICIT_CTE}
SELECT isbn_clean AS isbn, avg(rating) AS rating_avg, count(*) AS rating_count,
       stddev_samp(rating) AS rating_stddev, quantile_cont(rating, 0.5) AS rating_median,
       min(rating) AS rating_min, max(rating) AS rating_max
FROM explicit GROUP BY isbn_clean"""

RATING_REJECTS_SQL = f"""SELECT user_id, isbn, rating, received_at,
       CASE WHEN rating IS NULL OR rating <= 0 THEN 'not_explicit' ELSE 'bad_isbn' END AS reason
FROM reader_ratings WHERE rating IS NULL OR rating <= 0 OR {clean('isbn')} IS NULL"""

CLEAN_READER_PROFILES_SQL = f"WITH {USERS_CTE} SELECT * FROM users_c"

ENRICH_RATINGS_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM enriched"

DEMOGRAPHIC_RATINGS_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM demographic"

FEEDBACK_SPLIT_SQL = """SELECT count(*) FILTER (WHERE rating > 0) AS explicit_count,
       count(*) FILTER (WHERE rating = 0) AS implicit_count,
       count(*) FILTER (WHERE rating IS NULL OR rating < 0) AS other_count,
       count(*) AS total_count
FROM reader_ratings"""

BUILD_MASTER_SQL = f"WITH {MASTER_CTES} SELECT * FROM master"

MASTER_SUMMARY_SQL = f"""WITH {MASTER_CTES}
SELECT count(*) AS total_books, count(bc_rating) AS community_rated_books,
       count(*) FILTER (WHERE is_uk_publisher) AS uk_books FROM master"""

TOP_ENGAGEMENT_SQL = f"""WITH {MASTER_CTES}
SELECT row_number() OVER (ORDER BY engagement_score DESC NULLS LAST, book_key) AS rank,
       book_key, title, authors, goodreads_rating, bc_rating, engagement_score
FROM master ORDER BY engagement_score DESC NULLS LAST, book_key LIMIT 10"""

RATING_COMPARISON_SQL = f"""WITH {MASTER_CTES}
SELECT *, bc_rating - goodreads_rating AS rating_difference FROM master WHERE bc_rating IS NOT NULL"""


def _gap_sql(cond: str, order: str) -> str:
    return f"""WITH {MASTER_CTES},
cmp AS (SELECT *, bc_rating - goodreads_rating AS rating_difference FROM master WHERE bc_rating IS NOT NULL),
passing AS (SELECT * FROM cmp WHERE {cond}),
ranked AS (SELECT row_number() OVER (ORDER BY {order}, book_key) AS rank, * FROM passing)
SELECT rank, book_key, title, authors, goodreads_rating, bc_rating, rating_difference,
       (SELECT count(*) FROM passing) AS total_count
FROM ranked WHERE rank <= 10"""


COMMUNITY_FAVORITES_SQL = _gap_sql("rating_difference > 0.5", "rating_difference DESC")
CATALOG_FAVORITES_SQL = _gap_sql("rating_difference < -0.5", "rating_difference ASC")

HIDDEN_GEMS_SQL = f"""WITH {MASTER_CTES}
SELECT row_number() OVER (ORDER BY bc_rating DESC, book_key) AS rank, book_key, title, authors,
       goodreads_rating, bc_rating, goodreads_review_count, bc_rating_count, publisher
FROM master WHERE bc_rating >= 4.0 AND goodreads_review_count < 500 AND bc_rating_count >= 20"""

UK_PUBLISHER_PERFORMANCE_SQL = f"""WITH {MASTER_CTES},
p AS (
  SELECT publisher,
         round_even(avg(goodreads_rating) * 100, 0) / 100 AS avg_rating,
         count(goodreads_rating) AS book_count,
         round_even(stddev_samp(goodreads_rating) * 100, 0) / 100 AS rating_std,
         round_even(avg(goodreads_review_count) * 100, 0) / 100 AS avg_reviews,
         round_even(avg(bc_rating) * 100, 0) / 100 AS avg_bc_rating,
         round_even(avg(engagement_score) * 100, 0) / 100 AS avg_engagement
  FROM master WHERE is_uk_publisher GROUP BY publisher)
SELECT row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, publisher) AS rank, * FROM p"""

CATEGORY_FREQUENCIES_SQL = f"""WITH {MASTER_CTES}, c AS (SELECT book_category, count(*) AS book_count FROM master GROUP BY 1)
SELECT row_number() OVER (ORDER BY book_count DESC, book_category) AS rank, book_category, book_count FROM c"""

AGE_GROUP_FREQUENCIES_SQL = f"""WITH {USERS_CTE}, c AS (SELECT age_group, count(*) AS reader_count FROM users_c GROUP BY 1)
SELECT row_number() OVER (ORDER BY reader_count DESC, age_group) AS rank, age_group, reader_count FROM c"""

COUNTRY_FREQUENCIES_SQL = f"""WITH {USERS_CTE}
SELECT country, any_value(is_uk) AS is_uk, count(*) AS reader_count FROM users_c GROUP BY country"""

AGE_GROUP_PREFERENCES_SQL = f"""WITH {ENRICHED_CTES},
g AS (SELECT age_group, count(DISTINCT isbn) AS book_count, avg(rating_avg) AS avg_rating,
             CAST(sum(rating_count) AS BIGINT) AS total_ratings FROM demographic GROUP BY age_group)
SELECT row_number() OVER (ORDER BY avg_rating DESC, age_group) AS rank, * FROM g"""

RATING_HISTOGRAM_SQL = """SELECT 'all' AS kind, rating, count(*) AS row_count FROM reader_ratings WHERE rating IS NOT NULL GROUP BY rating
UNION ALL
SELECT 'explicit' AS kind, rating, count(*) AS row_count FROM reader_ratings WHERE rating > 0 GROUP BY rating"""

PREVIEW_ROWS_SQL = "SELECT * FROM catalog_books ORDER BY book_id LIMIT 3"

READER_ACTIVITY_SQL = f"""WITH {EXPLICIT_CTE},
a AS (SELECT user_id, count(*) AS rating_count, count(DISTINCT isbn_clean) AS distinct_isbns,
             avg(rating) AS avg_rating FROM explicit WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.*, a.user_id IN (SELECT user_id FROM reader_profiles WHERE user_id IS NOT NULL) AS has_profile FROM a"""

AGE_RATING_CORRELATION_SQL = f"""WITH {EXPLICIT_CTE.strip()}, {USERS_CTE.strip()},
r AS (SELECT e.user_id, rating, country, age FROM explicit e JOIN users_c u ON e.user_id = u.user_id)
SELECT country, count(DISTINCT user_id) AS reader_count, count(*) AS rating_count, avg(rating) AS avg_rating,
       count(age) AS aged_count,
       CASE WHEN min(age) < max(age) AND min(rating) FILTER (WHERE age IS NOT NULL) < max(rating) FILTER (WHERE age IS NOT NULL)
            THEN corr(age, rating) END AS age_correlation
FROM r GROUP BY GROUPING SETS ((country), ())"""

UK_READER_BOOK_RATINGS_SQL = f"""WITH {ENRICHED_CTES}
SELECT isbn_clean AS isbn,
       count(*) FILTER (WHERE coalesce(is_uk, false)) AS uk_count,
       avg(rating) FILTER (WHERE coalesce(is_uk, false)) AS uk_avg,
       count(*) FILTER (WHERE NOT coalesce(is_uk, false)) AS other_count,
       avg(rating) FILTER (WHERE NOT coalesce(is_uk, false)) AS other_avg
FROM enriched GROUP BY isbn_clean"""

GEMS_BY_PUBLISHER_SQL = f"""WITH {MASTER_CTES}
SELECT publisher, count(*) AS gem_count, avg(bc_rating) AS avg_bc_rating FROM master
WHERE bc_rating >= 4.0 AND goodreads_review_count < 500 AND bc_rating_count >= 20 AND publisher IS NOT NULL
GROUP BY publisher"""

AUTHOR_ROLLUP_SQL = f"""WITH {MASTER_CTES},
a AS (SELECT *, {strip("regexp_extract(authors, '^([^/,]*)', 1)")} AS first_author FROM master WHERE authors IS NOT NULL)
SELECT first_author, count(*) AS book_count, avg(goodreads_rating) AS avg_goodreads_rating,
       avg(bc_rating) AS avg_bc_rating, count(*) FILTER (WHERE book_category = 'Hidden Gem') AS hidden_gem_count,
       CAST(sum(goodreads_review_count) AS BIGINT) AS total_review_count
FROM a WHERE first_author <> '' GROUP BY first_author"""

_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

PUBLICATION_YEAR_ROLLUP_SQL = f"""WITH {CATALOG_CTES},
d AS (SELECT *, {strip('publication_date')} AS pd FROM books),
p AS (SELECT *, CAST(regexp_extract(pd, '{_MDY}', 1) AS INT) AS m, CAST(regexp_extract(pd, '{_MDY}', 2) AS INT) AS dd,
             CAST(regexp_extract(pd, '{_MDY}', 3) AS INT) AS y FROM d WHERE regexp_matches(pd, '{_MDY}')),
v AS (SELECT * FROM p WHERE m BETWEEN 1 AND 12 AND y >= 1 AND dd BETWEEN 1 AND
        CASE WHEN m IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN m IN (4, 6, 9, 11) THEN 30
             WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END)
SELECT CAST(y AS BIGINT) AS publication_year, count(*) AS book_count, avg(goodreads_rating) AS avg_goodreads_rating,
       avg(goodreads_review_count) AS avg_review_count, count(*) FILTER (WHERE is_uk_publisher) AS uk_book_count
FROM v GROUP BY y"""

ISBN_BRIDGE_COMMUNITY_SQL = f"""WITH {EXPLICIT_CTE}
SELECT {stem('isbn_clean')} AS stem, avg(rating) AS bc_rating_avg, count(*) AS bc_rating_count,
       stddev_samp(rating) AS bc_rating_stddev, quantile_cont(rating, 0.5) AS bc_rating_median,
       avg(rating) / 2 AS bc_rating_normalized
FROM explicit GROUP BY 1 HAVING count(*) >= 10"""


def _metrics(rows) -> str:
    """(metric, value) rows as a UNION ALL of single-row selects."""
    return "\nUNION ALL ".join(f"SELECT '{name}' AS metric, {expr} AS value" for name, expr in rows)


ANALYSIS_REPORTS_SQL = f"""WITH {MASTER_CTES}
""" + _metrics([
    ("Total Books", "(SELECT CAST(count(*) AS DOUBLE) FROM master)"),
    ("Books with Community Ratings", "(SELECT CAST(count(bc_rating) AS DOUBLE) FROM master)"),
    ("UK Publisher Books", "(SELECT CAST(count(*) FILTER (WHERE is_uk_publisher) AS DOUBLE) FROM master)"),
    ("Average Goodreads Rating", "(SELECT avg(goodreads_rating) FROM master)"),
    ("Average Community Rating", "(SELECT avg(bc_rating) FROM master)"),
    ("Books with Rating Gap > 0.5", "(SELECT CAST(count(*) FILTER (WHERE rating_gap > 0.5) AS DOUBLE) FROM master)"),
    ("Hidden Gems Identified", "(SELECT CAST(count(*) FILTER (WHERE bc_rating >= 4.0 AND goodreads_review_count < 500 "
                               "AND bc_rating_count >= 20) AS DOUBLE) FROM master)"),
])

BI_CTES = MASTER_CTES + """,
bi AS (
  SELECT book_key AS "Book Key", isbn AS "ISBN", title AS "Title", authors AS "Authors",
         goodreads_rating AS "Goodreads Rating", goodreads_review_count AS "Goodreads Review Count",
         coalesce(bc_rating, 0) AS "Community Rating", coalesce(bc_rating_count, 0) AS "Community Rating Count",
         bc_rating_stddev AS "Rating Std Dev", coalesce(rating_gap, 0) AS "Rating Gap",
         coalesce(book_category, 'No Category') AS "Book Category", engagement_score AS "Engagement Score",
         publisher AS "Publisher", CASE WHEN is_uk_publisher THEN 'True' ELSE 'False' END AS "Is UK Publisher",
         page_count AS "Page Count", coalesce(bc_rating, 0) > 0 AS "Has Community Rating",
         abs(coalesce(rating_gap, 0)) AS "Rating Difference Abs"
  FROM master
)"""

BI_EXPORT_SQL = f"WITH {BI_CTES} SELECT * FROM bi"

BI_SUMMARY_SQL = f"WITH {BI_CTES}\n" + _metrics([
    ("Total Books", "(SELECT CAST(count(*) AS DOUBLE) FROM bi)"),
    ("Books with Community Ratings", '(SELECT CAST(count(*) FILTER (WHERE "Has Community Rating") AS DOUBLE) FROM bi)'),
    ("UK Publisher Books", """(SELECT CAST(count(*) FILTER (WHERE "Is UK Publisher" = 'True') AS DOUBLE) FROM bi)"""),
    ("Average Goodreads Rating", '(SELECT avg("Goodreads Rating") FROM bi)'),
    ("Average Community Rating", '(SELECT avg("Community Rating") FILTER (WHERE "Community Rating" > 0) FROM bi)'),
    ("Hidden Gems", """(SELECT CAST(count(*) FILTER (WHERE "Book Category" = 'Hidden Gem') AS DOUBLE) FROM bi)"""),
    ("Popular Favorites", """(SELECT CAST(count(*) FILTER (WHERE "Book Category" = 'Popular Favorite') AS DOUBLE) FROM bi)"""),
]).replace("AS metric", 'AS "Metric"').replace("AS value", 'AS "Value"')

PUBLISHER_PERFORMANCE_SQL = f"""WITH {BI_CTES},
p AS (SELECT "Publisher", round_even(avg("Goodreads Rating") * 100, 0) / 100 AS "Avg Rating",
             round_even(avg("Goodreads Review Count") * 100, 0) / 100 AS "Avg Reviews",
             round_even(avg("Engagement Score") * 100, 0) / 100 AS "Avg Engagement",
             count("Title") AS "Book Count"
      FROM bi WHERE "Publisher" IS NOT NULL GROUP BY "Publisher")
SELECT row_number() OVER (ORDER BY "Avg Engagement" DESC NULLS LAST, "Publisher") AS "Rank", * FROM p"""

PUBLISHER_CATEGORY_ENGAGEMENT_SQL = f"""WITH {BI_CTES}
SELECT "Publisher" AS publisher, "Book Category" AS book_category, avg("Engagement Score") AS avg_engagement,
       count(*) AS book_count
FROM bi WHERE "Is UK Publisher" = 'True' GROUP BY 1, 2"""

RATING_SCATTER_SQL = f"""WITH {BI_CTES}
SELECT "Book Key" AS book_key, "Goodreads Rating" AS goodreads_rating, "Community Rating" AS community_rating,
       "Goodreads Review Count" AS goodreads_review_count, "Book Category" AS book_category FROM bi"""

HIDDEN_GEM_TABLE_SQL = f"""WITH {BI_CTES}
SELECT row_number() OVER (ORDER BY "Community Rating" DESC, "Book Key") AS rank, "Book Key" AS book_key,
       "Title" AS title, "Authors" AS authors, "Community Rating" AS community_rating,
       "Goodreads Review Count" AS goodreads_review_count
FROM bi WHERE "Book Category" = 'Hidden Gem'"""

HIDDEN_GEM_THRESHOLD_GRID_SQL = f"""WITH {MASTER_CTES},
grid AS (SELECT r.v AS min_rating, m.v AS max_reviews, n.v AS min_votes
         FROM (VALUES (3.5), (4.0), (4.5)) r(v), (VALUES (100), (500), (1000)) m(v), (VALUES (10), (20), (50)) n(v))
SELECT CAST(g.min_rating AS DOUBLE) AS min_rating, CAST(g.max_reviews AS BIGINT) AS max_reviews,
       CAST(g.min_votes AS BIGINT) AS min_votes,
       (SELECT count(*) FROM master WHERE bc_rating >= g.min_rating AND goodreads_review_count < g.max_reviews
          AND bc_rating_count >= g.min_votes) AS gem_count,
       (SELECT count(DISTINCT publisher) FROM master WHERE bc_rating >= g.min_rating
          AND goodreads_review_count < g.max_reviews AND bc_rating_count >= g.min_votes) AS publisher_count
FROM grid g"""

CATALOG_AUDIT_SQL = f"""WITH {CATALOG_CTES},
k AS (SELECT c.*, kept.book_id IS NOT NULL AS is_kept
      FROM cat_keyed c LEFT JOIN (SELECT book_id FROM cat_ranked WHERE rn = 1) kept ON c.book_id = kept.book_id),
a AS (SELECT count(*) AS initial_rows, count(isbn_pref) AS rows_with_isbn, count(book_key) AS rows_with_key,
             count(*) FILTER (WHERE book_key IS NOT NULL AND NOT rating_ok) AS rows_bad_rating,
             count(*) FILTER (WHERE book_key IS NOT NULL AND rating_ok AND is_uk_publisher) AS uk_rows,
             count(*) FILTER (WHERE book_key IS NOT NULL AND rating_ok AND NOT is_kept) AS duplicate_rows,
             count(*) FILTER (WHERE is_kept) AS final_rows,
             count(*) FILTER (WHERE is_kept AND isbn_pref IS NOT NULL) AS final_with_isbn,
             count(*) FILTER (WHERE is_kept AND is_uk_publisher) AS final_uk_rows FROM k)
""" + _metrics([
    ("initial_rows", "(SELECT CAST(initial_rows AS DOUBLE) FROM a)"),
    ("rows_with_isbn", "(SELECT CAST(rows_with_isbn AS DOUBLE) FROM a)"),
    ("rows_without_isbn", "(SELECT CAST(initial_rows - rows_with_isbn AS DOUBLE) FROM a)"),
    ("rows_with_key", "(SELECT CAST(rows_with_key AS DOUBLE) FROM a)"),
    ("rows_without_key", "(SELECT CAST(initial_rows - rows_with_key AS DOUBLE) FROM a)"),
    ("rows_bad_rating", "(SELECT CAST(rows_bad_rating AS DOUBLE) FROM a)"),
    ("uk_rows", "(SELECT CAST(uk_rows AS DOUBLE) FROM a)"),
    ("duplicate_rows", "(SELECT CAST(duplicate_rows AS DOUBLE) FROM a)"),
    ("final_rows", "(SELECT CAST(final_rows AS DOUBLE) FROM a)"),
    ("rows_removed", "(SELECT CAST(initial_rows - final_rows AS DOUBLE) FROM a)"),
    ("percent_removed", "(SELECT CASE WHEN initial_rows > 0 THEN 100.0 * (initial_rows - final_rows) / initial_rows END FROM a)"),
    ("final_with_isbn", "(SELECT CAST(final_with_isbn AS DOUBLE) FROM a)"),
    ("final_uk_rows", "(SELECT CAST(final_uk_rows AS DOUBLE) FROM a)"),
])

COMMUNITY_AUDIT_SQL = f"""WITH {USERS_CTE}, {EXPLICIT_CTE.strip()},
per_isbn AS (SELECT isbn_clean, count(*) AS n FROM explicit GROUP BY 1)
""" + _metrics([
    ("exchange_rows", "(SELECT count(*) FROM exchange_books)"),
    ("exchange_valid_isbn", f"(SELECT count(*) FROM exchange_books WHERE {clean('isbn')} IS NOT NULL)"),
    ("exchange_dropped", f"(SELECT count(*) FROM exchange_books WHERE {clean('isbn')} IS NULL)"),
    ("rating_rows", "(SELECT count(*) FROM reader_ratings)"),
    ("explicit_ratings", "(SELECT count(*) FROM reader_ratings WHERE rating > 0)"),
    ("ratings_removed", "(SELECT count(*) FROM reader_ratings WHERE rating IS NULL OR rating <= 0)"),
    ("explicit_valid_isbn", "(SELECT count(*) FROM explicit)"),
    ("rated_isbns", "(SELECT count(*) FROM per_isbn)"),
    ("rated_isbns_min10", "(SELECT count(*) FROM per_isbn WHERE n >= 10)"),
    ("profile_rows", "(SELECT count(*) FROM users_c)"),
    ("uk_profiles", "(SELECT count(*) FROM users_c WHERE is_uk)"),
])

STEM_MASTER_CTES = CATALOG_CTES + "," + EXPLICIT_CTE + f""",
stem_community AS (
  SELECT {stem('isbn_clean')} AS stem, avg(rating) / 2 AS bc_rating_normalized, count(*) AS bc_rating_count,
         stddev_samp(rating) AS bc_rating_stddev
  FROM explicit GROUP BY 1 HAVING count(*) >= 10
),
stem_master AS (
  SELECT b.book_key, b.isbn, b.title, b.authors, b.goodreads_rating, b.goodreads_review_count,
         b.page_count, b.publisher, b.is_uk_publisher,
         c.bc_rating_normalized AS bc_rating, c.bc_rating_count, c.bc_rating_stddev,
         c.bc_rating_normalized - b.goodreads_rating AS rating_gap,
         CASE WHEN c.bc_rating_normalized >= 4 AND b.goodreads_review_count < 500 THEN 'Hidden Gem'
              WHEN c.bc_rating_normalized >= 4 THEN 'Popular Favorite'
              WHEN c.bc_rating_normalized < 3 THEN 'Underperformer' ELSE 'Average' END AS book_category,
         CASE WHEN b.goodreads_review_count + 1 > 0
              THEN b.goodreads_rating * log10(b.goodreads_review_count + 1) END AS engagement_score
  FROM books b LEFT JOIN stem_community c ON {stem('b.isbn')} = c.stem
  WHERE b.is_uk_publisher OR c.bc_rating_count IS NOT NULL
)"""

ISBN_BRIDGE_MASTER_SQL = f"WITH {STEM_MASTER_CTES} SELECT * FROM stem_master"

ISBN_COVERAGE_SQL = f"""WITH {STEM_MASTER_CTES},
community AS (SELECT isbn_clean AS isbn FROM explicit GROUP BY 1 HAVING count(*) >= 10),
ex AS (SELECT DISTINCT {clean('isbn')} AS isbn FROM exchange_books WHERE {clean('isbn')} IS NOT NULL),
b AS (SELECT isbn, {stem('isbn')} AS stem FROM books WHERE isbn IS NOT NULL)
SELECT count(*) AS books_with_isbn,
       count(*) FILTER (WHERE isbn IN (SELECT isbn FROM community)) AS community_exact,
       count(*) FILTER (WHERE stem IN (SELECT stem FROM stem_community)) AS community_stem,
       count(*) FILTER (WHERE isbn IN (SELECT isbn FROM ex)) AS exchange_exact,
       count(*) FILTER (WHERE stem IN (SELECT {stem('isbn')} FROM ex)) AS exchange_stem
FROM b"""

GEMS_BY_AGE_GROUP_SQL = f"""WITH {MASTER_CTES}, {USERS_CTE.strip()}, {ENRICH_CTES.strip()}
SELECT age_group, count(DISTINCT isbn) AS gem_count, avg(rating_avg) AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM demographic WHERE isbn IN (SELECT isbn FROM master WHERE book_category = 'Hidden Gem')
GROUP BY age_group"""


def _raw_columns():
    from folioscope.sources.tables import RAW_SCHEMAS

    return [(t, f.name, f.dataType.simpleString()) for t, schema in RAW_SCHEMAS.items() for f in schema.fields]


PROFILE_INPUTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS row_count,
       count(*) - count("{c}") AS null_count, count(DISTINCT "{c}") AS distinct_count FROM {t}"""
    for t, c, ty in _raw_columns()
)

_TOKENS = ", ".join("'" + tok.replace("'", "''") + "'" for tok in (
    "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#N/A N/A",
    "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"))


def _missing(c: str, ty: str) -> str:
    if ty == "string":
        return f"""("{c}" IS NULL OR "{c}" = '' OR "{c}" IN ({_TOKENS}))"""
    return f'"{c}" IS NULL'


NULL_COUNTS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, ty)}) AS missing_count,
       100.0 * count(*) FILTER (WHERE {_missing(c, ty)}) / count(*) AS missing_percent FROM {t}"""
    for t, c, ty in _raw_columns()
) + ") WHERE missing_count > 0"


TOP_UK_PUBLISHERS_SQL = f"SELECT * FROM ({UK_PUBLISHER_PERFORMANCE_SQL}) WHERE rank <= 10"

APPROX_READERS_PER_BOOK_SQL = f"""WITH {EXPLICIT_CTE}
SELECT isbn_clean AS isbn, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_readers
FROM explicit WHERE user_id IS NOT NULL GROUP BY isbn_clean"""

APPROX_TOP_ISBNS_SQL = f"""WITH {EXPLICIT_CTE},
c AS (SELECT isbn_clean AS isbn, CAST(count(*) AS DOUBLE) AS est_count FROM explicit GROUP BY 1)
SELECT row_number() OVER (ORDER BY est_count DESC, isbn) AS rank, isbn, est_count
FROM c ORDER BY est_count DESC, isbn LIMIT 20"""

PROFILE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS BIGINT) AS column_count, "
    f"'{', '.join(cols)}' AS columns FROM {t}"
    for t, cols in (
        (t, [f"{c}:{ty}" for tt, c, ty in _raw_columns() if tt == t])
        for t in ("catalog_books", "exchange_books", "reader_profiles", "reader_ratings")
    )
)


def _describe(source: str, column: str, expr: str, table: str) -> str:
    return f"""SELECT '{source}' AS source, '{column}' AS column_name, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM {table})"""


DESCRIBE_NUMERIC_SQL = f"WITH {COMMUNITY_CTES}\n" + "\nUNION ALL ".join(
    [_describe("catalog", c, num(c), "catalog_books")
     for c in ("average_rating", "num_pages", "ratings_count", "text_reviews_count")]
    + [_describe("profiles", "age", num("age"), "reader_profiles")]
    + [_describe("community", c, c, "community")
       for c in ("bc_rating_avg", "bc_rating_count", "bc_rating_stddev", "bc_rating_median", "bc_rating_normalized")]
)


PUBLISH_TABLES_SQL = f"""WITH {CATALOG_CTES}, {COMMUNITY_CTES.strip()}, {USERS_CTE.strip()}, {ENRICH_CTES.strip()}
SELECT 'books' AS table_name, (SELECT count(*) FROM books) AS row_count
UNION ALL SELECT 'community_ratings', (SELECT count(*) FROM community)
UNION ALL SELECT 'users', (SELECT count(*) FROM users_c)
UNION ALL SELECT 'demographic_ratings', (SELECT count(*) FROM demographic)"""
