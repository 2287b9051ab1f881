"""Impute missing user agents from the same client's nearest request in time.

A client's requests are aggregated to one row per second and partitioned into time blocks. The size
of a window partition is therefore bounded by the block length, however busy the client is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import bucket_number
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.joins import salted_lookup_join
from hitloom.operators.sessions import SESSION_GAP_SECONDS
from hitloom.sources.scratch import materialize

# A block spans 16 times the tolerance, so one donor in eight is replicated to an adjacent block.
_BLOCK_BITS = 4


def fill_missing_agents(
    requests: DataFrame, tolerance_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``ip``, ``timestamp``, ``user_agent``, ``status`` and ``donor_uuid`` for each uuid.

    A request that has a user agent gets the status ``stated``. Any other is ``filled`` from its
    donor, the nearest stated request with the same IP less than ``tolerance_seconds`` away, or is
    ``unknown`` if there is none. Ties are broken by earliest timestamp, then by smallest uuid.
    """
    deduplicated = materialize(
        deduplicate_requests(requests, "ip", "timestamp", "user_agent")
    )
    has_agent = F.col("user_agent").isNotNull()
    per_second = deduplicated.groupBy("ip", "timestamp").agg(
        F.min(F.when(has_agent, F.struct("timestamp", "uuid", "user_agent"))).alias(
            "offer"
        ),
        F.bool_or(~has_agent).alias("wanted"),
    )
    donors = _find_nearest_donors(per_second, tolerance_seconds)
    filled = salted_lookup_join(
        deduplicated.filter(~has_agent), donors, ["ip", "timestamp"], "uuid"
    )
    filled = filled.select(
        "uuid",
        "ip",
        "timestamp",
        "donor.user_agent",
        F.when(F.col("donor").isNull(), "unknown").otherwise("filled").alias("status"),
        F.col("donor.uuid").alias("donor_uuid"),
    )
    stated = deduplicated.filter(has_agent).withColumn("status", F.lit("stated"))
    return filled.unionByName(stated, allowMissingColumns=True)


def _find_nearest_donors(per_second: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Find the nearest donor, if any, for each IP and second that has a missing user agent.

    In ``per_second``, ``wanted`` flags a missing agent and ``offer`` holds the candidate donor.
    """
    bucket = bucket_number(F.col("timestamp"), tolerance_seconds)

    def block_id(bucket_offset: int) -> Column:
        return F.shiftright(
            F.coalesce(F.try_add(bucket, F.lit(bucket_offset)), bucket), _BLOCK_BITS
        )

    def nearest_candidate(order: Column) -> Column:
        window = Window.partitionBy("ip", "block").orderBy(order)
        return F.last("offer", ignorenulls=True).over(window)

    def candidate_within_tolerance(side: str) -> Column:
        distance = F.abs(F.col(f"{side}.timestamp") - F.col("timestamp")).alias(
            "distance"
        )
        return F.when(
            distance < tolerance_seconds, F.struct(distance, F.col(side).alias("donor"))
        )

    target_blocks = F.when(F.isnull("offer"), F.array(block_id(0))).otherwise(
        F.sequence(block_id(-1), block_id(1))
    )
    candidates = {
        "earlier": nearest_candidate(F.asc("timestamp")),
        "later": nearest_candidate(F.desc("timestamp")),
    }
    with_candidates = per_second.withColumn(
        "block", F.explode(target_blocks)
    ).withColumns(candidates)
    donor = F.least(*map(candidate_within_tolerance, candidates))["donor"].alias(
        "donor"
    )
    recipients = with_candidates.filter(
        F.col("wanted") & (F.col("block") == block_id(0))
    )
    return recipients.select("ip", "timestamp", donor)
