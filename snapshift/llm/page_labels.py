"""Labels of web pages, from the labelled documents whose text they carry."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.llm.common import text_of

_ARTICLE = re.compile(r"(?is)<article\b[^<>]*>(.*?)(?:</article\b|\Z)")
#: Scripts, navigation and the title, which repeats the text's first words; one left open reaches to the end.
_ASIDE = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|nav|footer|h1)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(r"(?i)</?(?:p|br|div|h[2-6]|li|ul|ol|tr|td|th|table|pre|blockquote|section)\b[^<>]*>")
_TAG = re.compile(r"</?[a-zA-Z][^<>]*>")


def article_text(page: str) -> str:
    """The text of a page's articles, or of the whole page if it has none, without markup."""
    page = _ASIDE.sub("\n", page)
    body = "\n".join(_ARTICLE.findall(page)) or page
    return html.unescape(_TAG.sub("", _BREAK.sub("\n", body)))


def sentences(text: Column, least: int = 40) -> Column:
    """The distinct sentences of at least ``least`` characters; a text without any is one sentence."""
    plain = F.regexp_replace(text, r"[^\S\n]+|\xA0+", " ")
    found = F.array_distinct(F.filter(F.split(plain, r"\s*[.!?\n]\s*"), lambda s: F.length(s) >= least))
    whole = F.trim(F.regexp_replace(text, r"[\s\xA0]+", " "))
    return F.when(F.size(found) > 0, found).when(whole != "", F.array(whole)).otherwise(F.array().cast("array<string>"))


def label_pages(
    pages: DataFrame,
    docs: DataFrame,
    labels: DataFrame,
    html_col: str = "html",
    id_col: str = "doc_id",
    text_col: str = "text",
    least_cover: float = 0.8,
) -> DataFrame:
    """``pages`` without ``html_col`` and with ``good``: 1, 0, or null where no labelled text is known; an earlier column ``good`` is replaced.

    ``labels`` has the label ``good`` (1, 0 or null) of documents by ``id_col``.  Every sentence has the mean label of the
    documents that hold it.  A page whose text consists of such sentences, by length at least
    ``least_cover`` of it, gets the mean of their labels, rounded.  Sentences are looked up one by one, so
    a text with many copies makes no pairs of pages and documents.  Pages without text, and repeated
    documents without a label, get and give none; repeated pages get equal labels, an empty table none.
    """

    @F.pandas_udf("string")
    def article(column: pd.Series) -> pd.Series:
        return column.map(article_text, na_action="ignore")

    # hashed before the join, so that no text is moved
    hashed = docs.select(id_col, F.transform(sentences(text_of(text_col)), lambda s: F.xxhash64(s)).alias("sentences"))
    known = (
        hashed.join(labels.where("good IS NOT NULL").select(id_col, "good"), id_col)
        .select("good", F.explode("sentences").alias("sentence"))
        .groupBy("sentence").agg(F.avg("good").alias("good"))
    )
    keyed = pages.drop("good").withColumn("__page", F.xxhash64(html_col))
    # equal pages share a key; their repeated sentences leave both shares as they are
    texts = keyed.select("__page", article(html_col).alias("text"))
    held = texts.select("__page", F.explode(sentences(text_of("text"))).alias("sentence"))
    held = held.select("__page", F.xxhash64("sentence").alias("sentence"), F.length("sentence").alias("size"))
    covered = F.sum(F.when(F.col("good").isNotNull(), F.col("size")))
    judged = (
        held.join(known, "sentence", "left")
        .groupBy("__page").agg(F.sum("size").alias("size"), covered.alias("covered"), F.sum(F.col("good") * F.col("size")).alias("sum"))
        .where(F.col("covered") >= least_cover * F.col("size"))
        .select("__page", F.when(F.col("sum") >= F.col("covered") / 2, 1).otherwise(0).alias("good"))
    )
    return keyed.drop(html_col).join(judged, "__page", "left").drop("__page")
