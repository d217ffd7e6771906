"""folioscope: book-catalog and reader-rating analytics on Spark.

The package cleans a book catalog and a feed of reader ratings, joins them
on ISBN into one scored ``master`` dataset and derives the reports and BI
tables built on it. Every rule is a Spark column expression and every
operator a DataFrame transformation, so the same code runs on a laptop
and on a cluster.

Layout:

* ``functions`` - column rules (ISBN normalization, numeric coercion,
  publisher canonicalization, reader demographics, scores).
* ``operators`` - DataFrame -> DataFrame transformations.
* ``sources`` - raw tables, delimited files, stage tables and workspaces.
* ``plans`` - jobs over the raw tables that write stage tables and reports.
* ``streaming`` - streaming and incremental maintenance of the stage tables.
"""

__version__ = "0.1.0"
