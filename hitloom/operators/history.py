"""Top-N user agents by cumulative count at every time step.

Forward-filling every agent through every step would cost O(agents * steps). But counts never
decrease, so an agent outside the top N at a step in which it was active stays outside until it is
active again. Only the top N active agents of each step are therefore forward-filled, and only to
the end of a block of steps. The top N at the start of each block is computed by recursing on whole
blocks, which keeps the work linear in the number of steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import bucket_number, floor_to_multiple
from hitloom.operators.counts import leaderboard_order
from hitloom.operators.ranking import top_n_per_group
from hitloom.sources.scratch import checkpoint_dataframe

STEPS_PER_BLOCK = 256


def top_agents_per_step(
    running_counts: DataFrame, last_step: int, n: int, block_size: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return the top ``n`` agents and their ``position`` at every ``step`` through ``last_step``.

    ``running_counts`` holds the cumulative ``count`` of each ``user_agent`` for each ``step`` in
    which it was active.
    """
    step = F.col("step")
    if last_step >= block_size:
        running_counts = checkpoint_dataframe(running_counts)
        per_block = _latest(
            running_counts.withColumn("step", bucket_number(step, block_size))
        )
        top_per_block = top_agents_per_step(
            per_block, last_step // block_size, n, block_size
        ).drop("position")
        carried_over = top_per_block.withColumn("step", (step + 1) * block_size).filter(
            step <= last_step
        )
        running_counts = _latest(running_counts.unionByName(carried_over))

    next_active_step = F.lead(step).over(Window.partitionBy("user_agent").orderBy(step))
    valid_until = (
        F.least(
            next_active_step,
            floor_to_multiple(step, block_size) + block_size,
            F.lit(last_step + 1),
        )
        - 1
    )
    top_active = top_n_per_group(
        running_counts.withColumn("until", valid_until),
        ["step"],
        leaderboard_order(),
        n,
    )
    steps = F.explode(F.sequence(step, "until")).alias("step")
    candidates = top_active.select("user_agent", steps, "count")
    return top_n_per_group(candidates, ["step"], leaderboard_order(), n)


def _latest(running_counts: DataFrame) -> DataFrame:
    return running_counts.groupBy("user_agent", "step").agg(
        F.max("count").alias("count")
    )
