"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule rejects a document whose signal, a ratio between 0 and 1, exceeds a cutoff. Suppose that, across all rules,
``k`` of a stratum's ``n`` labelled good documents are at or above a cutoff. Then the probability that the rules reject
more than a fraction ``risk`` of all its good documents is at most the probability of fewer than ``k`` successes in
``n`` trials at that rate (Wald, 1943). This exact binomial bound determines ``k``, which is split across the rules. The
significance level is split across the strata (Bonferroni correction), so the guarantee holds for all of them at once.
"""

import bisect
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, expr, lit, posexplode

from tickloom.llm.batches import arrow_schema
from tickloom.llm.joins import lookup_join
from tickloom.llm.scratch import materialize_result, scratch
from tickloom.llm.text_measures import measure

# Each rule's signal, as (numerator, denominator) SQL expressions.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}
# Signals and cutoffs are in thousandths, so a cutoff equal to this value rejects nothing.
SIGNAL_SCALE = 1000

_CUTOFFS_SCHEMA = "stratum string, n_good long, n_bad long, cutoffs array<int>"


def base_failed() -> Column:
    """Return whether a document has fewer than 20 words, or more than 30% of its words in repeated windows."""
    return (col("n_words") < 20) | (100 * col("n_repeat_words") > 30 * col("n_words"))


def _signals() -> Column:
    return array(
        *(
            expr(f"{SIGNAL_SCALE} * ({numerator}) div greatest({denominator}, 1)")
            for numerator, denominator in RULES.values()
        )
    )


def binomial_rejection_limit(n_trials: int, risk: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha`` for ``X ~ Binomial(n_trials, risk)``."""
    successes = np.arange(math.ceil(n_trials * risk))
    log_ratios = np.log((n_trials - successes) / (successes + 1)) + math.log(
        risk / (1 - risk)
    )
    log_pmf = n_trials * math.log1p(-risk) + np.concatenate([[0], log_ratios.cumsum()])
    return int(
        np.searchsorted(np.logaddexp.accumulate(log_pmf), math.log(alpha), "right")
    )


def choose_cutoff(
    good_counts: np.ndarray, bad_counts: np.ndarray, rejection_limit: int
) -> int:
    """Return the cutoff that minimizes misclassifications with fewer than ``rejection_limit`` false rejections.

    ``good_counts`` and ``bad_counts`` are histograms of labelled documents by signal value. Ties go to the middle
    cutoff. If no cutoff reduces the error count, the returned cutoff rejects nothing.
    """
    false_rejections = good_counts.sum() - good_counts.cumsum()
    errors = np.where(
        false_rejections < rejection_limit,
        false_rejections + bad_counts.cumsum(),
        np.inf,
    )
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return (
        int(best_cutoffs[len(best_cutoffs) // 2])
        if errors.min() < bad_counts.sum()
        else SIGNAL_SCALE
    )


@dataclass(frozen=True)
class QualityRules:
    """Calibrated cutoffs: one row per ``stratum``, plus a fallback row with a null stratum that pools all others."""

    table: DataFrame
    by: str

    @classmethod
    def calibrate(
        cls,
        metrics: DataFrame,
        labels: DataFrame,
        *,
        by: str = "lang",
        risk: float = 0.05,
        confidence: float = 0.95,
    ) -> "QualityRules":
        """Fit cutoffs that keep every stratum's false rejection rate at most ``risk``, with the given ``confidence``.

        ``metrics`` is the output of ``measure``. ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0 for a
        random holdout set. Null labels are ignored, and conflicting labels resolve to the lowest. Only documents that
        pass the base rules are used. Each value of the column ``by`` with enough good labels forms its own stratum;
        all other values, including null, are pooled. If the pool also has too few, only the base rules apply to it.
        """
        if not 0 < risk < 1 or not 0.5 <= confidence < 1:
            raise ValueError(
                "The risk must lie in (0, 1) and the confidence in [0.5, 1)"
            )
        resolved_labels = (
            labels.where("quality IS NOT NULL")
            .groupBy("doc_id")
            .agg((F.min("quality") > 0).alias("good"))
        )
        stratum = col(by).cast("string").alias("stratum")
        is_good = col("good")
        schema = arrow_schema(_CUTOFFS_SCHEMA)
        with scratch(metrics) as materialize:
            eligible = metrics.where(~base_failed()).select(
                "doc_id", stratum, _signals().alias("signals")
            )
            holdout = materialize(eligible.join(resolved_labels, "doc_id").distinct())
            stratum_sizes = materialize(
                holdout.groupBy("stratum").agg(count_if(is_good).alias("n_good"))
            )
            alpha = (1 - confidence) / max(stratum_sizes.count(), 1)
            search_limit = math.ceil(4 * (len(RULES) - math.log(alpha)) / risk)
            min_good_labels = bisect.bisect_left(
                range(search_limit),
                len(RULES),
                key=lambda size: binomial_rejection_limit(size, risk, alpha),
            )

            def fit_cutoffs(counts: pa.Table) -> pa.Table:
                histograms = np.zeros((2, len(RULES), SIGNAL_SCALE + 1), np.int64)
                indices = tuple(
                    counts[name].to_numpy().astype(int)
                    for name in ("good", "rule", "signal")
                )
                histograms[indices] = counts["count"]
                n_bad, n_good = histograms[:, 0].sum(axis=1).tolist()
                rejection_limit = binomial_rejection_limit(n_good, risk, alpha) // len(
                    RULES
                )
                cutoffs = [
                    choose_cutoff(good_counts, bad_counts, rejection_limit)
                    for bad_counts, good_counts in zip(*histograms)
                ]
                return pa.table(
                    [counts["stratum"][:1], [n_good], [n_bad], [cutoffs]], schema=schema
                )

            large_strata = stratum_sizes.where(col("n_good") >= min_good_labels)
            pooled = lookup_join(
                holdout,
                col("stratum"),
                large_strata,
                lambda entry: {"stratum": entry["stratum"]},
                spread="doc_id",
            )
            signals = pooled.select(
                "stratum", "good", posexplode("signals").alias("rule", "signal")
            )
            counts = signals.groupBy("stratum", "good", "rule", "signal").count()
            return cls(
                materialize_result(
                    counts.groupBy("stratum").applyInArrow(fit_cutoffs, _CUTOFFS_SCHEMA)
                ),
                by,
            )

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``failed_rules`` (names of failed calibrated rules) and ``kept`` (no rule failed).

        A null or empty text fails the base rules. A signal equal to its cutoff passes.
        """
        pooled_row = self.table.where("stratum IS NULL").first()
        default_cutoffs = lit(
            pooled_row["cutoffs"] if pooled_row else [SIGNAL_SCALE] * len(RULES)
        )

        def evaluate_rules(stratum: Column) -> dict[str, Column]:
            signals = _signals()
            cutoffs = coalesce(stratum["cutoffs"], default_cutoffs)
            failed_rules = F.filter(
                lit(list(RULES)), lambda _, i: signals[i] > cutoffs[i]
            )
            passes_all = ~base_failed() & (F.size(failed_rules) == 0)
            return {
                "base_failed": base_failed(),
                "failed_rules": failed_rules,
                "kept": passes_all,
            }

        return lookup_join(
            metrics,
            col(self.by).cast("string"),
            self.table,
            evaluate_rules,
            spread="doc_id",
        )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Calibrate rules on ``labels`` and return the documents that pass, with their metrics. No text is shuffled.

    ``kwargs`` are passed to :meth:`QualityRules.calibrate`.
    """
    metrics = measure(docs)
    return (
        QualityRules.calibrate(metrics, labels, **kwargs).judge(metrics).where("kept")
    )
