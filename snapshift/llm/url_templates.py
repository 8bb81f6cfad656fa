"""URL verdicts from rules and, where no rule fits, from learned path templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import UPPER, read, stored
from snapshift.llm.page_labels import label_pages

#: Rules of the page filter: host and path prefix, verdict.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
ANY = "*"


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and every subdomain if the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _smoothed(good: str, labelled: str, prior: Column, strength: float) -> Column:
    return (F.col(good) + strength * prior) / (F.col(labelled) + strength)


def path_templates(
    urls: DataFrame, depth: int = 4, least_share: float = 0.02, strength: float = 4.0, distance: float = 1.0
) -> DataFrame:
    """The template of every (host, shape) in ``urls`` and its smoothed purity.

    ``urls`` has ``host``, ``shape`` and ``good`` (1, 0 or null for unlabelled).
    The shapes of a host form a tree of path segments.  Level by level, from the root:

    * a segment that fewer than ``least_share`` of its siblings' pages have is
      variable and becomes ``*``;
    * a branch whose labelled purity differs from its siblings' pooled purity by no more
      than ``distance`` standard errors is statistically alike and joins ``*``;
      one without labels has nothing that sets it apart.

    Segments below ``depth`` levels stay together as one last segment.  The
    purity of a template is its share of good pages, drawn towards that of its
    host, and that towards the share of all pages, by ``strength`` pages each.
    """
    counts = (F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    tree = stored(
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"),
            F.count("good").cast("double").alias("labelled"),
        )
        .withColumn("rest", F.split("shape", "/", depth + 1))
        .withColumn("template", F.element_at("rest", 1))
        .withColumn("rest", F.slice("rest", 2, depth)),
        "shapes",
    )
    for _ in range(depth):
        tree = tree.withColumn("segment", F.get("rest", F.lit(0)))
        branches = tree.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(*counts)
        parents = branches.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.sum("labelled").alias("all_labelled")
        )
        pooled = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(pooled * (1 - pooled) / F.greatest("labelled", F.lit(1.0)))
        apart = (F.col("labelled") > 0) & (F.abs(F.col("good") / F.greatest("labelled", F.lit(1.0)) - pooled) > distance * error)
        own = branches.join(parents, ["host", "template"]).where((F.col("n") >= least_share * F.col("all_n")) & apart)
        own = own.select("host", "template", "segment", F.lit(True).alias("own"))
        step = F.when(F.col("own"), F.col("segment")).otherwise(ANY)
        tree = stored(
            tree.join(own, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", step)))
            .withColumn("rest", F.when(F.size("rest") > 1, F.slice("rest", 2, depth)).otherwise(F.array().cast("array<string>")))
            .drop("segment", "own"),
            "templates",
        )
    whole = tree.agg(((F.coalesce(F.sum("good"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0.0)) + 2)).alias("prior"))
    hosts = tree.groupBy("host").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).crossJoin(F.broadcast(whole))
    hosts = hosts.select("host", _smoothed("good", "labelled", F.col("prior"), strength).alias("host_purity"))
    leaves = tree.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).join(hosts, "host")
    leaves = leaves.select("host", "template", _smoothed("good", "labelled", F.col("host_purity"), strength).alias("purity"))
    return tree.select("host", "shape", "template").join(leaves, ["host", "template"])


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    least_purity: float = 0.5,
    label_col: str | None = None,
) -> DataFrame:
    """A verdict for every url: its longest rule's, else that of its path template.

    Templates learn from the pages' labels in ``label_col`` (1 for good, 0 or null), or
    without that column from the verdicts on the pages that a rule judges.
    A template is rejected (``block``) when its smoothed purity is
    below ``least_purity``.  A null url, or one without ``://``, has an empty
    host and path and is judged like any other.  Repeated rows give repeated
    results, and an empty table none.

    Columns: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity``.
    """
    label = F.col(label_col) if label_col else F.lit(None)
    parts = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), label.cast("int").alias("label")
    )
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select(
        "*", rule.alias("rule"), says.alias("says"), F.regexp_replace("path", "[0-9]+", "0").alias("shape")
    )
    good = F.col("label") if label_col else F.when(F.col("says") == "allow", 1).when(F.col("says") == "block", 0)
    templates = path_templates(judged.select("host", "shape", good.alias("good")))
    learned = F.when(F.col("purity") >= least_purity, "allow").otherwise("block")
    return judged.join(templates, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("says", learned).alias("verdict"), "template", "purity"
    )


def judge_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The verdict on every page's url; templates learn from pages that carry the text of labelled documents.

    A good page's text has quality and isn't toxic.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read(spark, table_dir, "labels").select("doc_id", good.cast("int").alias("good"))
    pages = label_pages(read(spark, table_dir, "pages"), read(spark, table_dir, "documents"), labels)
    return judge_urls(stored(pages, "labelled-pages"), RULES, label_col="good")


#: Host, path and rule of ``judge_pages`` in SQL.
PAGE_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id,
           coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules(rule, host, path) AS (VALUES
    ('org/', 'org', '/'), ('example.org/es/', 'example.org', '/es/'), ('example.org/en/1', 'example.org', '/en/1'),
    ('com/fr/', 'com', '/fr/'), ('com/de/', 'com', '/de/'))
SELECT p.page_id, p.host, p.path, arg_max(r.rule, length(r.rule)) AS rule
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
