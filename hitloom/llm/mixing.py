"""Sample sources to target mixture weights using hierarchical token budgets.

Documents are grouped into a tree of domains, languages and sources. The token budget is allocated
top-down, with each node splitting its budget among its children by weight. A child that cannot fill
its share within ``max_epochs`` passes over its documents is capped at its capacity, and the excess
is redistributed to its siblings. A shortfall therefore only spills over to an ancestor's siblings
once that ancestor's entire subtree is exhausted.

Each leaf samples its documents in epochs, each with its own seeded order, and stops at the first
document that reaches the budget. Documents are never split, so a leaf exceeds its budget by less
than one document.

A null language or source maps to the node ``""``. Null or negative token counts are treated as 0.
Rows with the same ID, including null, share a sort key in every epoch and are sampled together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.operators.joins import lookup_join
from hitloom.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The total budget is ``budget_share`` times the corpus token count.

    ``weights`` maps a node's path, like ``("web",)`` or ``("web", "en", "forum")``, to its weight
    relative to its siblings. Using ``WILDCARD`` for every ancestor, like ``(WILDCARD, "en")``, sets
    a default for all nodes with that name at that level. Other nodes default to a weight of 1, and
    a weight of 0 excludes a subtree. ``domains`` maps each source to its domain.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if min(self.budget_share, self.max_epochs, *self.weights.values()) < 0:
            raise ValueError("weights, budget and epochs must not be negative")

    def leaf(self) -> list[Column]:
        """Return the domain, language and source columns that identify a document's leaf."""
        lang, source = (F.coalesce(name, F.lit("")) for name in LEVELS[1:])
        domain = F.coalesce(
            _map_lookup(self.domains, source), F.lit(self.default_domain)
        )
        return [
            column.alias(name) for column, name in zip((domain, lang, source), LEVELS)
        ]

    def weight(self, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` levels."""
        exact_path = F.array(*LEVELS[:depth])
        wildcard_path = F.array(*[F.lit(WILDCARD)] * (depth - 1), LEVELS[depth - 1])
        return F.coalesce(
            _map_lookup(self.weights, exact_path),
            _map_lookup(self.weights, wildcard_path),
            F.lit(1.0),
        )


def sample_mixture(
    docs_df: DataFrame,
    config: MixtureConfig,
    token_count: Column,
    epoch: str | None = "epoch",
) -> DataFrame:
    """Return each row once per epoch in which it is sampled, using ``token_count`` as its size.

    The zero-based epoch number is written to the column named by ``epoch``, unless that is None.
    """
    token_counts_df = materialize(_select_token_counts(docs_df, config, token_count))
    leaves_df = materialize(_with_epochs(_compute_budgets(token_counts_df, config)))
    cutoffs_df = leaves_df.join(
        _compute_epoch_cutoffs(token_counts_df, leaves_df, config), list(LEVELS), "left"
    )

    keyed_df = docs_df.select(F.struct("*").alias("row"), "doc_id", *config.leaf())
    joined_df = lookup_join(
        keyed_df,
        materialize(cutoffs_df.select(*LEVELS, "full", "cut")),
        LEVELS,
        "doc_id",
    )
    num_epochs = F.col("full") + F.when(
        _last_epoch_sort_key(config) <= F.col("cut"), 1
    ).otherwise(0)
    sampled_df = joined_df.filter(num_epochs > 0).select(
        "row", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    )
    row = F.col("row").withField(epoch, F.col("col")) if epoch else F.col("row")
    return sampled_df.select(row.alias("row")).select("row.*")


def compute_leaf_budgets(
    docs_df: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Return each leaf's path, its ``documents`` and ``tokens`` counts, and its ``budget``."""
    return _compute_budgets(_select_token_counts(docs_df, config, token_count), config)


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    items = (
        list(item) if isinstance(item, tuple) else item
        for item in chain(*mapping.items())
    )
    return (
        F.try_element_at(F.create_map(*map(F.lit, items)), key)
        if mapping
        else F.lit(None)
    )


def _select_token_counts(
    docs_df: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    clamped_count = F.greatest(token_count.cast("bigint"), F.lit(0))
    return docs_df.select("doc_id", *config.leaf(), clamped_count.alias("tokens"))


def _compute_budgets(token_counts_df: DataFrame, config: MixtureConfig) -> DataFrame:
    is_included = (
        F.least(*(config.weight(depth + 1) for depth in range(len(LEVELS)))) > 0
    )
    capacity = F.when(
        is_included, F.floor(F.sum("tokens") * config.max_epochs)
    ).otherwise(0)
    totals = F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
    leaves_df = materialize(
        token_counts_df.groupBy(*LEVELS).agg(*totals, capacity.alias("capacity"))
    )

    total_budget = round(
        (leaves_df.agg(F.sum("tokens")).first()[0] or 0) * config.budget_share
    )
    budgets_df = None
    for depth in range(1, len(LEVELS) + 1):
        parent_cols = list(LEVELS[: depth - 1])
        nodes_df = leaves_df.groupBy(*LEVELS[:depth]).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes_df = nodes_df.filter(F.col("capacity") > 0).withColumn(
            "weight", config.weight(depth)
        )
        nodes_df = (
            nodes_df.join(budgets_df, parent_cols)
            if parent_cols
            else nodes_df.withColumn("budget", F.lit(total_budget))
        )
        budgets_df = _allocate_to_children(nodes_df, parent_cols, LEVELS[depth - 1])
    return (
        leaves_df.drop("capacity")
        .join(budgets_df, list(LEVELS), "left")
        .fillna({"budget": 0})
    )


def _allocate_to_children(
    nodes_df: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's allocation, in whole tokens.

    Uses weighted water-filling: children saturate in ascending order of capacity per unit weight.
    Assuming that all preceding siblings are saturated gives each child a candidate rate (tokens per
    unit weight) for the remaining ones. The actual rate is the maximum of these candidates.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    asc_window = Window.partitionBy(*parent_cols).orderBy(capacity / weight, child_col)
    # Reverse the order: Spark sums a growing frame in one pass but recomputes a shrinking one per row.
    desc_window = Window.partitionBy(*parent_cols).orderBy(
        F.desc(capacity / weight), F.desc(child_col)
    )
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    preceding_window = asc_window.rowsBetween(frame_start, -1)
    remaining_window = desc_window.rowsBetween(frame_start, 0)

    def sum_preceding(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name).over(preceding_window), F.lit(0))

    rate = (F.col("budget") - sum_preceding("capacity")) / F.sum(weight).over(
        remaining_window
    )
    share = F.least(
        capacity,
        weight * F.max("rate").over(asc_window.rowsBetween(frame_start, frame_end)),
    )
    shares_df = nodes_df.withColumn("rate", rate).withColumn("share", share)
    # Rounding the running sum keeps the siblings' total exact.
    allocation = F.round(sum_preceding("share") + F.col("share")) - F.round(
        sum_preceding("share")
    )
    return shares_df.select(
        *parent_cols, child_col, allocation.cast("bigint").alias("budget")
    )


def _with_epochs(leaves_df: DataFrame) -> DataFrame:
    """Return each leaf's ``full`` epoch count, leftover budget (``rest``) and bucket count (``ranges``)."""
    return leaves_df.filter(F.col("budget") > 0).select(
        *LEVELS,
        F.expr("budget div tokens").cast("int").alias("full"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        F.ceil(F.sqrt("documents")).alias("ranges"),
    )


def _last_epoch_sort_key(config: MixtureConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "full", "doc_id"), 1)


def _compute_epoch_cutoffs(
    token_counts_df: DataFrame, leaves_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the last sampled sort key, as ``cut``, for each leaf with a partial epoch.

    A leaf's n documents are split by sort key into sqrt(n) range buckets. This avoids a full sort:
    only the bucket totals and the documents in the bucket where the budget runs out are sorted.
    """
    remaining_budget = F.col("rest")
    bucketed_df = lookup_join(token_counts_df, leaves_df, LEVELS, "doc_id").filter(
        remaining_budget > 0
    )
    bucketed_df = bucketed_df.withColumn("place", _last_epoch_sort_key(config))
    bucketed_df = bucketed_df.withColumn(
        "range", F.floor(F.col("place") / 2.0**63 * F.col("ranges"))
    )

    bucket_totals_df = bucketed_df.groupBy(*LEVELS, "rest", "range").agg(
        F.sum("tokens").alias("sum")
    )
    preceding_tokens = F.sum("sum").over(
        Window.partitionBy(*LEVELS).orderBy("range")
    ) - F.col("sum")
    cutoff_buckets_df = bucket_totals_df.withColumn(
        "due", remaining_budget - preceding_tokens
    ).filter(F.col("due").between(1, F.col("sum")))

    candidates_df = bucketed_df.join(
        cutoff_buckets_df.select(*LEVELS, "range", "due"), [*LEVELS, "range"]
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy(*LEVELS, "range").orderBy("place")
    )
    budget_reached_df = candidates_df.withColumn("running", running_total).filter(
        F.col("running") >= F.col("due")
    )
    return budget_reached_df.groupBy(*LEVELS).agg(F.min("place").alias("cut"))
