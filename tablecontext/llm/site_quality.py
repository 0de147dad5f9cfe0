"""Site-aware document quality scoring using hierarchical empirical Bayes.

The model nests documents within paths, paths within hosts, and hosts within the corpus. The three
variance components are estimated from all documents by the method of moments and determine the
weight of a site's own mean: the estimate shrinks towards the parent level when a site has few
documents or between-site variance is low. The path's posterior then replaces the corpus-wide
prior in the classifier's odds. This is Jewell's hierarchical credibility model (1975).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablecontext.llm.classifier import Classifier, predict_log_odds
from tablecontext.llm.steps import working_tables
from tablecontext.operators.frames import broadcast_if_small, lookup_join
from tablecontext.scratch import materialize

# Clamp priors so that a document's own score can always override its site's prior.
_MIN_PRIOR = 0.01
_MIN_VARIANCE = 1e-6

# (pattern, replacement) pairs that convert HTML to visible text. `&amp;` must be unescaped last.
_MARKUP_REPLACEMENTS = [
    (r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)", ""),
    (r"(?i)(?:</?(?:br|div|h[1-6]|li|p|td|th|title|tr)\b[^<>]*>)++", "\n"),
    (r"<[a-zA-Z/!][^<>]*>", ""),
    (r"\n\s+", "\n"),
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&(?:apos|#39|#x27);", "'"),
    ("&amp;", "&"),
]


class VarianceComponents(NamedTuple):
    """The corpus mean and the variance contributed by each level of the hierarchy."""

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host (without `www.`) and top-level directory, or nulls."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_quality(
    docs: DataFrame,
    host: Column,
    path: Column,
    quality: Classifier,
    toxicity: Classifier,
) -> DataFrame:
    """Compute each document's posterior probabilities of being high quality and of being toxic.

    Output columns are `doc_id`, `host`, `path`, `quality`, `toxicity` and `kept` (quality is at
    least 0.5 and toxicity at most 0.5). Each score also has a `_text` column with the raw
    classifier probability, and `_host` and `_path` columns with the site's leave-one-out
    posteriors.

    A null host or path is treated as a separate site, null text is scored as empty text, and
    duplicate rows are each counted. Extra columns are ignored and empty input produces no rows.
    Texts are scored in linear time and never truncated.
    """
    docs_with_site = docs.select(
        "doc_id", "text", host.alias("host"), path.alias("path")
    )
    classifiers = {"quality": quality, "toxicity": toxicity}
    with working_tables(docs.sparkSession) as persist_result:
        log_odds_df = materialize(
            predict_log_odds(docs_with_site, classifiers, ["doc_id", "host", "path"])
        )
        score_variances, site_stats = compute_site_statistics(
            log_odds_df, list(classifiers)
        )
        scored_df = log_odds_df.withColumn("site", F.struct("host", "path")).join(
            site_stats, "site"
        )
        for score_col, variances in zip(classifiers, score_variances):
            scored_df = _add_posterior(scored_df, score_col, variances)
        kept_sql = "quality >= 0.5 AND toxicity <= 0.5 AS kept"
        return persist_result(
            scored_df.drop(*site_stats.columns).selectExpr(
                "doc_id", kept_sql, "* EXCEPT (doc_id)"
            )
        )


def classify_pages(
    pages: DataFrame, quality: Classifier, toxicity: Classifier
) -> DataFrame:
    """Run `classify_quality` per `page_id`, using the visible text of `html` and the site of `url`.

    Pages with a null or unparseable URL share one site. An unclosed comment or script extends to
    the end of the page, as it would in a browser.
    """
    text = F.col("html")
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        text = F.regexp_replace(text, pattern, replacement)
    docs = pages.select("page_id", F.btrim(text, F.lit("\n")), "url").toDF(
        "doc_id", "text", "url"
    )
    scored_df = classify_quality(docs, *parse_site(F.col("url")), quality, toxicity)
    return scored_df.withColumnRenamed("doc_id", "page_id")


def compute_site_statistics(
    log_odds_df: DataFrame, score_cols: Sequence[str]
) -> tuple[list[VarianceComponents], DataFrame]:
    """Return each log-odds column's variance components and the per-`site` sums for posteriors.

    `n` is the path's row count, and each score's `_total` is the sum of its probabilities.
    `_precision` and `_weighted` are sums over the host's paths of the precision of the path mean
    and of the precision-weighted path mean. All scores are aggregated in a single pass.
    """
    path_terms, host_terms = {"n": "1D"}, {}
    for score_col in score_cols:
        probability_sql = _sigmoid_sql(score_col)
        path_terms |= {
            f"{score_col}_total": probability_sql,
            f"{score_col}_squares": f"pow({probability_sql}, 2)",
        }
    host_key = F.struct("host").alias("owner")
    path_stats = materialize(
        log_odds_df.groupBy(host_key, "path").agg(*_sum_columns(path_terms))
    )
    moments = _compute_moments(path_stats, score_cols)
    score_variances = [
        _estimate_variance_components(moments.get(score_col))
        for score_col in score_cols
    ]
    for score_col, variances in zip(score_cols, score_variances):
        noise_sql = f"({variances.documents!r}D + {variances.paths!r}D * n)"
        host_terms[f"{score_col}_precision"] = f"n / {noise_sql}"
        host_terms[f"{score_col}_weighted"] = f"{score_col}_total / {noise_sql}"
    site_stats = lookup_join(
        path_stats, path_stats.groupBy("owner").agg(*_sum_columns(host_terms)), "owner"
    ).selectExpr("struct(owner.host AS host, path) AS site", "* EXCEPT (owner, path)")
    return score_variances, broadcast_if_small(site_stats)


def _sum_columns(terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _compute_moments(
    path_stats: DataFrame, score_cols: Sequence[str]
) -> dict[str, Row]:
    """Compute the corpus-wide sums needed to estimate each score's variance components."""
    stack_args = ", ".join(
        f"'{score_col}', {score_col}_total, {score_col}_squares"
        for score_col in score_cols
    )
    stack_sql = f"stack({len(score_cols)}, {stack_args}) AS (score, total, squares)"
    host_terms = {
        "n": "n",
        "total": "total",
        "squares": "squares",
        "paths": "1",
        "path_fit": "total * total / n",
        "path_pairs": "n * n",
    }
    host_stats = (
        path_stats.selectExpr("owner", "n", stack_sql)
        .groupBy("score", "owner")
        .agg(*_sum_columns(host_terms))
    )
    corpus_terms = {name: name for name in host_terms} | {
        "hosts": "1",
        "host_fit": "total * total / n",
        "host_pairs": "n * n",
        "path_size": "path_pairs / n",
    }
    return {
        row.score: row
        for row in host_stats.groupBy("score")
        .agg(*_sum_columns(corpus_terms))
        .collect()
    }


def _estimate_variance_components(sums: Row | None) -> VarianceComponents:
    """Estimate variance components by unbalanced nested ANOVA from a `_compute_moments` row."""
    if sums is None:
        return VarianceComponents(0.5, 0.0, 0.0, _MIN_VARIANCE)

    def estimate_variance(excess_ss: float, dof: float) -> float:
        return max(excess_ss / dof, 0.0) if dof > 1e-9 else 0.0

    corpus_fit = sums.total**2 / sums.n
    # If every path has only one document, estimate the document variance from the next level up.
    levels = [(sums.path_fit, sums.paths), (sums.host_fit, sums.hosts), (corpus_fit, 1)]
    fit, num_groups = next((level for level in levels if level[1] < sums.n), levels[-1])
    doc_variance = max(
        estimate_variance(sums.squares - fit, sums.n - num_groups), _MIN_VARIANCE
    )
    excess_ss = sums.path_fit - sums.host_fit - doc_variance * (sums.paths - sums.hosts)
    path_variance = estimate_variance(excess_ss, sums.n - sums.path_size)
    explained_ss = doc_variance * (sums.hosts - 1) + path_variance * (
        sums.path_size - sums.path_pairs / sums.n
    )
    host_variance = estimate_variance(
        sums.host_fit - corpus_fit - explained_ss, sums.n - sums.host_pairs / sums.n
    )
    return VarianceComponents(
        sums.total / sums.n, host_variance, path_variance, doc_variance
    )


def _add_posterior(
    df: DataFrame, score_col: str, variances: VarianceComponents
) -> DataFrame:
    """Replace the log odds in `score_col` with a posterior, using leave-one-out (LOO) site sums."""
    probability = F.expr(_sigmoid_sql(score_col))
    n = F.col("n")
    total = F.col(f"{score_col}_total")
    noise, loo_noise = (
        variances.documents + variances.paths * size for size in (n, n - 1)
    )
    precision = F.col(f"{score_col}_precision") - n / noise + (n - 1) / loo_noise
    weighted_sum = (
        F.col(f"{score_col}_weighted")
        - total / noise
        + (total - probability) / loo_noise
    )
    host_mean = (variances.mean + variances.hosts * weighted_sum) / (
        1 + variances.hosts * precision
    )
    path_mean = (
        host_mean
        + variances.paths * (total - probability - (n - 1) * host_mean) / loo_noise
    )
    adjusted_log_odds = (
        F.col(score_col) + _log_odds(path_mean) - _log_odds(F.lit(variances.mean))
    )
    new_columns = {
        f"{score_col}_text": probability,
        f"{score_col}_host": host_mean,
        f"{score_col}_path": path_mean,
        score_col: adjusted_log_odds,
    }
    return df.withColumns(new_columns).withColumn(score_col, probability)


def _sigmoid_sql(score_col: str) -> str:
    return f"1 / (1 + exp(-{score_col}))"


def _log_odds(prior: Column) -> Column:
    clamped = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.ln(clamped / (1 - clamped))
