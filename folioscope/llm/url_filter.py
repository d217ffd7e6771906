"""Allowing or blocking pages by their URL.

Given rules decide first. For the rest, what the rules decided is the labelled
material of a tree of path templates for every host:

* Going down the whole path, a segment that ``LEAST_PAGES`` pages share under its
  parent stays as it is, and a rarer one becomes the wildcard ``*``.
* Branches of one parent are merged where their shares of blocked pages don't
  differ more than chance allows.
* A template is blocked if its smoothed share of blocked pages reaches
  ``BLOCKED``. Smoothing draws templates with few labelled pages towards their
  host, and hosts towards all others. There each template counts once, so that one
  large section doesn't decide for the rest of its host.

Everything is counted before it is shuffled, so a host may hold any share of
the pages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.sources.workspace import ensure_checkpoint_dir

#: (rule, verdict): a host, with its subdomains, and the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
LEAST_PAGES = 5
SMOOTHING, DIFFERENT, BLOCKED = 10.0, 1.96, 0.5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def with_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` to pages with ``host`` and ``path``."""
    ensure_checkpoint_dir(pages.sparkSession)
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    rows = pages.withColumn("segments", segments).withColumn("template", F.lit("/"))
    level = 0
    while True:
        below = rows.withColumn("segment", F.get("segments", F.lit(level))).where("segment is not null")
        recurring = below.groupBy("host", "template", "segment").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
        # a parent of fewer pages has only wildcards below
        if below.groupBy("host", "template").count().where(F.col("count") >= LEAST_PAGES).isEmpty():
            break
        recurring = recurring.select("host", "template", "segment", F.lit(True).alias("recurs"))
        rows = rows.withColumn("segment", F.get("segments", F.lit(level))).join(recurring, ["host", "template", "segment"], "left")
        step = F.when(F.col("segment").isNull(), "").when(F.col("recurs"), F.concat("segment", F.lit("/"))).otherwise("*/")
        rows = rows.withColumn("template", F.concat("template", step)).drop("segment", "recurs").checkpoint()
        level += 1
    rest = F.repeat(F.lit("*/"), F.greatest(F.size("segments") - level, F.lit(0)))
    return rows.withColumn("template", F.concat("template", rest)).drop("segments")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``host``, ``template``, ``purity`` (the smoothed share of blocked pages)
    and ``judged`` of every template, from pages whose ``known`` verdict may be
    null."""
    blocked, labelled = F.count_if(F.col("known") == "block"), F.count("known")
    templates = pages.groupBy("host", "template").agg(blocked.alias("blocked"), labelled.alias("labelled"))
    templates = templates.withColumn("parent", F.regexp_replace("template", r"[^/]+/$", ""))
    share = F.try_divide("blocked", "labelled")
    siblings = Window.partitionBy("host", "parent").orderBy(share, "template")
    n, b = F.lag("labelled").over(siblings), F.lag("blocked").over(siblings)
    pooled = (b + F.col("blocked")) / F.greatest(n + F.col("labelled"), F.lit(1))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest("labelled", F.lit(1))))
    apart = F.coalesce(F.abs(share - b / F.greatest(n, F.lit(1))) > DIFFERENT * spread, F.lit(False))
    branches = templates.withColumn("apart", apart.cast("int")).withColumn("branch", F.sum("apart").over(siblings))
    branches = branches.withColumn("known_any", F.col("labelled") > 0)
    merged = branches.groupBy("host", "parent", "known_any", "branch").agg(
        F.sum("blocked").alias("b"), F.sum("labelled").alias("n"), F.collect_list("template").alias("templates"))
    hosts = templates.groupBy("host").agg(F.coalesce(F.sum(share), F.lit(0.0)).alias("host_b"), F.count(share).alias("host_n"))
    everywhere = hosts.agg(((F.coalesce(F.sum("host_b"), F.lit(0)) + 1) / (F.coalesce(F.sum("host_n"), F.lit(0)) + 2)).alias("x")).first().x
    host_share = (F.col("host_b") + SMOOTHING * everywhere) / (F.col("host_n") + SMOOTHING)
    purity = (F.col("b") + SMOOTHING * host_share) / (F.col("n") + SMOOTHING)
    return merged.join(hosts, "host").select("host", F.explode("templates").alias("template"), purity.alias("purity")).withColumn(
        "judged", F.when(F.col("purity") >= BLOCKED, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits or null, and the
    ``verdict``, with the ``template`` that decides where no rule does.

    Null URLs, and those without ``://``, have an empty host and path and are
    judged like one more host. Repeated rows are judged alike.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    rows = with_templates(rows.withColumns({"rule": rule, "known": known}))
    judged = rows.join(template_verdicts(rows), ["host", "template"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("known", "judged").alias("verdict"), "template")
