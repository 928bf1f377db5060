"""Allowing or blocking pages by their url: rules first, then a learned judgement.

Urls that no rule covers are judged by logistic regression on hashed runs of three
and four characters of host and path, trained on a small table of labelled urls.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 2**16
LABELLED_URLS = 5000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, all its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(F.col(url), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    labelled: DataFrame | None = None,
    id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Of several rules that fit, the longest decides; ``rule`` is its host and path, or
    NULL.  Other urls get the verdict that the model learned from ``labelled`` (``host``,
    ``path``, ``verdict``) gives, by default from at most ``LABELLED_URLS`` distinct urls
    of ``pages`` that a rule covers.  Without any labelled url they are allowed.  A url
    that is NULL or has no ``://`` has an empty host and path.
    """
    parts = pages.select(F.col(id), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.select("*", _ruled(rules, lambda r: r.host + r.path).alias("rule"), _ruled(rules, lambda r: r.verdict).alias("known"))
    if labelled is None:
        labelled = ruled.where("known IS NOT NULL").select("host", "path", F.col("known").alias("verdict")).distinct()
    sample = labelled.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(LABELLED_URLS)
    model = fit_urls(sample)
    if model is None:
        judged = ruled.withColumn("learned", F.lit("allow"))
    else:
        judged = model.transform(_features(ruled)).withColumn(
            "learned", F.when(F.col("prediction") == 1, "block").otherwise("allow")
        )
    return judged.select(id, "host", "path", "rule", F.coalesce("known", "learned").alias("verdict"))


def fit_urls(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Learn from ``host``, ``path`` and ``verdict``; None where there is no row."""
    rows = _features(labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")))
    if rows.isEmpty():
        return None
    return LogisticRegression(regParam=0.001, maxIter=50).fit(rows)


def _ruled(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits host and path, or NULL."""
    fits = [
        F.when(
            (F.col("host") == r.host) | F.col("host").endswith("." + r.host), F.when(F.col("path").startswith(r.path), value(r))
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _features(urls: DataFrame) -> DataFrame:
    """Add hashed counts of the runs of characters in host and path, whose ends are marked."""
    runs = [
        f"transform(sequence(1, greatest(1, length({part}) + {3 - size})), "
        f"i -> concat('{part} ', substring(concat('^', {part}, '$'), i, {size})))"
        for part in ("host", "path")
        for size in (3, 4)
    ]
    grams = urls.withColumn("_runs", F.expr(f"concat({', '.join(runs)})"))
    return HashingTF(numFeatures=FEATURES, inputCol="_runs", outputCol="features").transform(grams)
