"""URL filtering: site rules label the URLs they match, and a model trained on those labels classifies the rest.

The model is a pair of character-level Markov models, one for allowed and one for blocked URLs.
A URL's per-character log-likelihood ratio is calibrated into a block probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.batches import text_or_empty
from bursar.llm.markov import MarkovModels, fit_markov_models
from bursar.sources.scratch import Scratch, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is written, such as `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and the linear calibration from their log-likelihood ratio to the log-odds of blocking."""

    markov: MarkovModels
    slope: float
    intercept: float

    def with_block_probability(self, pages: DataFrame) -> DataFrame:
        """Add the predicted `block_probability` of each `url`. A null URL is treated as an empty string."""
        ratios = self.markov.with_log_ratio(pages, "url", "block_probability")
        log_odds = self.slope * F.col("block_probability") + self.intercept
        return ratios.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))


def filter_urls(
    pages: DataFrame, rules: Iterable[SiteRule], threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` for every row's `url`.

    A matching rule determines the verdict. Unmatched URLs are scored by a model trained on all matched
    URLs, and are blocked only if the probability is strictly above `threshold`. No model is trained unless
    the rules produce both allowed and blocked rows; without one, the probability is null and unmatched
    URLs are allowed. Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows each
    count in training, empty input gives empty output, and existing columns with the output names are replaced.
    """
    labeled = apply_site_rules(pages, rules)
    model = fit_url_model(
        labeled.select("url", (F.col("verdict") == BLOCK).alias("rejected"))
    )
    if model is None:
        scored = labeled.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        scored = model.with_block_probability(labeled)
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


def apply_site_rules(pages: DataFrame, rules: Iterable[SiteRule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (both null if no rule matches).

    The host follows the first `://`, with ASCII letters lowercased, and the path ends at `?` or `#`. Both
    are empty if the URL is null or has no `://`. Block rules win ties in length. All rules are compiled into
    one expression, which suits a manually curated list but does not scale to many thousands of rules.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    name = verdict = F.when(F.lit(False), "")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_matches = host_matches & F.col("path").startswith(rule.path)
        name = name.when(rule_matches, rule.name)
        verdict = verdict.when(rule_matches, rule.verdict)
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": name, "verdict": verdict}
    )


def fit_url_model(
    examples: DataFrame, order: int = 5, min_share: float = 0
) -> UrlModel | None:
    """Train on every `url` with a non-null boolean `rejected` label. Return None unless both classes are present.

    A model is overconfident on its training data, so the calibration (Platt scaling) is fitted on a 20%
    holdout scored by models trained on the rest. Duplicate URLs land in the same split. If either split
    lacks a class, all URLs are used for both. The final models train on every URL and keep every n-gram
    unless `min_share` is set. They are stored as an intermediate table and have the same lifetime as one.
    """
    scratch = Scratch(examples.sparkSession)
    labeled = examples.filter(F.col("rejected").isNotNull()).select(
        F.col("url").alias("text"),
        F.col("rejected").alias("label"),
        (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    urls, n_strata = scratch.save_measured(
        "urls", labeled, F.size(F.collect_set(F.struct("label", "held_out")))
    )
    try:
        final_models = calibration_models = fit_markov_models(urls, order, min_share)
        if len(final_models.labels) < 2:
            return None
        with scratch_scope():
            if n_strata == 4:
                calibration_models = fit_markov_models(
                    urls.filter(~F.col("held_out")), order, min_share
                )
                urls = urls.filter("held_out")
            ratios = calibration_models.with_log_ratio(urls, "text", "ratio").select(
                F.col("label").cast("double"), "ratio"
            )
            ratios = scratch.save("ratios", ratios).withColumn(
                "features", array_to_vector(F.array("ratio"))
            )
            calibrator = LogisticRegression(regParam=1e-3).fit(ratios)
        return UrlModel(
            final_models, float(calibrator.coefficients[0]), calibrator.intercept
        )
    finally:
        scratch.clear()
