"""Quality filters with a statistical guarantee on the false rejection rate of good documents.

Two *base rules* are fixed: a document needs at least 50 words, of which at most half may be
repetition. The cutoffs of the additional ``RULES`` are learned from labelled documents that pass
the base rules, following Angelopoulos et al., "Learn then test" (2021):

1. A quarter of them is used to propose cutoffs for the rules that reject bad documents with few
   false rejections.
2. Relaxing all proposed cutoffs together, one level at a time, gives a sequence of nested filters.
3. The remaining three quarters are held out to test that sequence in each stratum, most lenient
   filter first, using an exact binomial bound on the false rejection rate. The last filter to pass
   is used.

Fixed-sequence testing needs no multiple-testing correction within a stratum, and a Bonferroni
correction is applied across strata. So with probability ``1 - error``, no stratum loses more than
the fraction ``risk`` of the good documents that pass the base rules, provided the labelled
documents were sampled at random.

Strata with too few labels are pooled. If no filter passes, for example when there are no labels,
only the base rules apply. A null stratum is treated as ``""``. Null labels are ignored. Labelled
duplicates of a text count once, and are considered good if any of their labels is good. Every row
is evaluated on its own text, regardless of its id.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.binomial import clopper_pearson_upper_bound
from hitloom.llm.text_counts import text_counts
from hitloom.operators.joins import prefilter_by_keys
from hitloom.sources.scratch import materialize, temporary_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule caps the ratio of two text counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

POOLED_STRATUM = None

# Cutoffs lie on the log-scale grid 2 ** (level / 8), from about 0.001 to 1000.
_LEVELS_PER_DOUBLING = 8
_LEVELS = range(-80, 81)

_PROPOSAL_SPLIT_MODULUS = 4
# A proposed cutoff must reject this many bad documents per good one rejected, and its net gain
# must reach a minimum fraction of all bad documents.
_FALSE_REJECT_COST = 4
_MIN_GAIN, _MIN_GAIN_SHARE = 2, 0.01


@dataclass(frozen=True)
class RiskConfig:
    """The guarantee that cutoffs must satisfy. All but the ``max_strata`` largest strata are pooled."""

    risk: float = 0.05
    error: float = 0.05
    max_strata: int = 500


@dataclass(frozen=True)
class Certificate:
    """A stratum's certified filter: the proposal loosened by ``relaxed`` levels, and its risk ``bound``."""

    relaxed: int
    good: int
    rejected: int
    bound: float


@dataclass(frozen=True)
class Calibration:
    """The proposed level of each selected rule, and each stratum's certificate, if any."""

    proposal: Mapping[str, int]
    certificates: Mapping[str | None, Certificate | None]

    def cutoffs(self, stratum: str) -> dict[str, float]:
        """Return the maximum ratio allowed by each active rule in a stratum."""
        if not (
            certificate := self.certificates.get(
                stratum, self.certificates[POOLED_STRATUM]
            )
        ):
            return {}
        return {
            rule: _level_to_cutoff(level + certificate.relaxed)
            for rule, level in self.proposal.items()
        }

    def broken_rules(self, counts: Column, stratum: Column) -> Column:
        """Return the names of the active rules that a document with these counts violates."""
        relaxations = {
            name: certificate and certificate.relaxed
            for name, certificate in self.certificates.items()
        }
        relaxation = F.when(F.lit(False), 0)
        for name in sorted(relaxations.keys() - {POOLED_STRATUM}):
            relaxation = relaxation.when(stratum == name, relaxations[name])
        relaxation = relaxation.otherwise(relaxations[POOLED_STRATUM])
        violations = (
            F.when(_min_passing_level(counts, rule) > level + relaxation, rule)
            for rule, level in self.proposal.items()
        )
        return F.array_compact(F.array(*violations).cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``broken_rules`` for every row.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).
    """
    metrics_df = materialize(_compute_metrics(docs, stratum).drop("row"))
    assessed_df = _apply_rules(
        metrics_df, _calibrate_from_metrics(metrics_df, labels, guarantee)
    )
    return assessed_df.select(
        "doc_id", "counts.*", "base_failed", "kept", "broken_rules"
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskConfig = RiskConfig(),
) -> Calibration:
    """Learn and certify cutoffs from all labelled documents.

    If the labelled ids are few enough to broadcast, metrics are computed only for those documents.
    """
    doc_id = F.col("doc_id").cast("bigint")
    texts_df = docs.select(doc_id, "text", F.col(stratum).alias("stratum"))
    labelled_df = prefilter_by_keys(texts_df, labels.select(doc_id), "doc_id")
    return _calibrate_from_metrics(
        _compute_metrics(labelled_df, "stratum").drop("row"), labels, guarantee
    )


def drop_low_quality(
    docs: DataFrame, calibration: Calibration, stratum: str = "lang"
) -> DataFrame:
    """Return the rows that pass all rules, preserving all columns. Does not trigger a shuffle."""
    return (
        _apply_rules(_compute_metrics(docs, stratum), calibration)
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    return docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        text_counts("text").alias("counts"),
    )


def _apply_rules(metrics_df: DataFrame, calibration: Calibration) -> DataFrame:
    violations = calibration.broken_rules(F.col("counts"), F.col("stratum"))
    assessed_df = metrics_df.withColumns(
        {"base_failed": _fails_base_rules(), "broken_rules": violations}
    )
    return assessed_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def _fails_base_rules() -> Column:
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _level_to_cutoff(level: int) -> float:
    return 2 ** (level / _LEVELS_PER_DOUBLING)


def _min_passing_level(counts: Column, rule: str) -> Column:
    """Return the level of the lowest cutoff at which a document passes the rule."""
    numerator, denominator = RULES[rule]
    level = F.ceil(
        _LEVELS_PER_DOUBLING
        * F.log2(F.try_divide(counts[numerator], counts[denominator]))
    )
    return F.least(F.greatest(level, F.lit(_LEVELS[0])), F.lit(_LEVELS[-1]))


def _required_relaxation(proposal: Mapping[str, int]) -> Column:
    """Return the number of levels by which the proposal must be relaxed for a document to pass."""
    excess_levels = (
        _min_passing_level(F.col("counts"), rule) - level
        for rule, level in proposal.items()
    )
    return F.array_max(F.array(F.lit(0), *excess_levels))


def _calibrate_from_metrics(
    metrics_df: DataFrame, labels: DataFrame, guarantee: RiskConfig
) -> Calibration:
    binary_labels_df = labels.select(
        "doc_id", (F.col("quality").cast("int") != 0).alias("good")
    ).dropna()
    labelled_df = metrics_df.filter(~_fails_base_rules()).join(
        binary_labels_df, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("stratum", "text_hash", "counts").agg(
        F.max("good").alias("good")
    )
    in_proposal_split = F.pmod("text_hash", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    with temporary_tables() as materialize_temp:
        examples_df = materialize_temp(deduplicated_df)
        proposal = _propose_rule_levels(examples_df.filter(in_proposal_split))
        holdout_df = examples_df.filter(~in_proposal_split & F.col("good"))
        return Calibration(proposal, _certify_strata(holdout_df, proposal, guarantee))


def _propose_rule_levels(examples_df: DataFrame) -> dict[str, int]:
    """Greedily add the highest-gain rule on the remaining documents until the gain is too small."""
    proposal = {}
    min_gain = max(
        _MIN_GAIN, _MIN_GAIN_SHARE * examples_df.filter(~F.col("good")).count()
    )
    while unused_rules := [rule for rule in RULES if rule not in proposal]:
        levels = F.posexplode(
            F.array(
                *(_min_passing_level(F.col("counts"), rule) for rule in unused_rules)
            )
        )
        gain = F.when(F.col("good"), -_FALSE_REJECT_COST).otherwise(1).alias("gain")
        remaining_df = examples_df.filter(_required_relaxation(proposal) == 0).select(
            levels.alias("rule", "level"), gain
        )
        gains = {rule: Counter() for rule in unused_rules}
        for rule_index, level, total_gain in (
            remaining_df.groupBy("rule", "level").sum("gain").collect()
        ):
            gains[unused_rules[rule_index]][level] = total_gain

        candidates = {rule: _find_best_level(gains[rule]) for rule in unused_rules}
        best_rule = max(unused_rules, key=lambda rule: candidates[rule][0])
        if candidates[best_rule][0] < min_gain:
            break
        proposal[best_rule] = candidates[best_rule][1]
    return proposal


def _find_best_level(gains: Counter) -> tuple[int, int]:
    """Return the maximum gain from rejecting everything above a level, and that level.

    If adjacent levels tie, choose the one nearest the midpoint of their cutoffs.
    """
    gain_above = {
        threshold: sum(gain for level, gain in gains.items() if level > threshold)
        for threshold in _LEVELS
    }
    high = low = max(reversed(_LEVELS), key=gain_above.get)
    while gain_above.get(low - 1) == gain_above[high]:
        low -= 1
    return gain_above[high], round(
        _LEVELS_PER_DOUBLING
        * math.log2((_level_to_cutoff(low) + _level_to_cutoff(high)) / 2)
    )


def _certify_strata(
    holdout_df: DataFrame, proposal: Mapping[str, int], guarantee: RiskConfig
) -> dict[str | None, Certificate | None]:
    stratum_sizes_df = (
        holdout_df.groupBy("stratum").count().orderBy(F.desc("count"), "stratum")
    )
    tested_strata = [POOLED_STRATUM]
    for name, size in stratum_sizes_df.take(guarantee.max_strata):
        if (
            clopper_pearson_upper_bound(
                0, size, guarantee.error / (len(tested_strata) + 1)
            )
            <= guarantee.risk
        ):
            tested_strata.append(name)

    stratum_key = F.when(F.col("stratum").isin(tested_strata[1:]), F.col("stratum"))
    relaxation_counts = defaultdict(Counter)
    for name, relaxation, count in (
        holdout_df.groupBy(stratum_key, _required_relaxation(proposal))
        .count()
        .collect()
    ):
        relaxation_counts[name][relaxation] = count
    adjusted_error = guarantee.error / len(tested_strata)
    return {
        name: _run_fixed_sequence_test(
            relaxation_counts[name], guarantee.risk, adjusted_error
        )
        for name in tested_strata
    }


def _run_fixed_sequence_test(
    relaxation_counts: Counter, risk: float, error: float
) -> Certificate | None:
    """Test increasingly strict filters on a stratum's good documents, stopping at the first failure."""
    certificate = None
    n_good = relaxation_counts.total()
    n_rejected = 0
    for relaxation in sorted({0, *relaxation_counts}, reverse=True):
        if (bound := clopper_pearson_upper_bound(n_rejected, n_good, error)) > risk:
            break
        certificate = Certificate(relaxation, n_good, n_rejected, bound)
        n_rejected += relaxation_counts[relaxation]
    return certificate
