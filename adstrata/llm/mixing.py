"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's token target, the mix uses those with the lowest KL divergence from
sampling every document once. The rates are ``min(max_copies, exp(tilt * size))``, where a source's ``tilt`` is the
Lagrange multiplier of its constraint in the convex dual. The dual's gradient is the sampled token count minus the
target and its Hessian is diagonal, so each Newton step is one aggregation regardless of the number of sources.
Long documents contribute more to their source's token count, so their rates are adjusted the most.

Only duplicate document rows are shuffled, unless there are too many duplicates or sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from adstrata.llm.frames import (
    WORD_PATTERN,
    left_join_results,
    uniform_draw,
    unused_column_name,
)
from adstrata.operators.joins import (
    prepare_lookup,
    prepare_unsized_lookup,
    store_and_measure,
)
from adstrata.operators.ranking import with_positions
from adstrata.runtime import store_with_observed_metric, write_aside

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 60

# Documents of similar size are hashed into this many buckets. Rounding corrections apply to whole buckets.
_ROUNDING_BUCKETS = 256
_CORRECTIONS = ("coarse", "fine")
# Large enough that the sampling rate reaches its bound even for a one-token document.
_TILT_LIMIT = 1000.0


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_positions(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[col("position") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that the sources' token shares match ``weights``.

    ``weights`` maps each ``source`` to a ``weight``; if it has several, the maximum is used. Null is treated as a
    regular source, and a missing weight counts as 0. ``size`` is a document's token count and defaults to its word
    count. The token budget is ``budget_share`` of all tokens. Each source is capped at ``max_copies`` times its own
    size, and the excess is redistributed to the other sources by weight.

    Adds ``size``, the source's ``source_size`` and ``target``, the document's ``rate``, and ``copies``: the rate
    rounded up or down based on a hash of doc_id and text. A document of size 0 uses no budget and is sampled once.
    Duplicate rows count individually, and their random draws are evenly spaced so that together they match their
    rate. The result is deterministic for the same rows and seed, regardless of partitioning. Raises
    ``ArithmeticError`` if any source's rates do not converge.
    """
    if max_copies < 1 or budget_share < 0:
        raise ValueError(
            "a mix needs max_copies of at least 1 and a budget that is not negative"
        )
    size = coalesce(word_count() if size is None else size, lit(0)).cast("bigint")
    draw_name = unused_column_name(docs)
    docs_with_draws = docs.withColumns(
        {"size": size, draw_name: uniform_draw(seed, "doc_id", "text")}
    )
    draw = col(draw_name)
    doc_sizes = write_aside(docs_with_draws.select("source", "size", draw_name))
    histogram = write_aside(
        doc_sizes.groupBy("source", "size").count().hint("rebalance")
    )
    targets = _with_targets(histogram, weights, budget_share, max_copies)
    tilts, source_rows = _solve_dual(histogram, targets, max_copies)

    duplicates = (
        doc_sizes.groupBy("source", "size", draw_name).count().where("count > 1")
    )
    duplicate_draws, duplicate_rows = store_and_measure(duplicates.select(draw_name))
    if duplicate_rows:
        duplicate_draws = prepare_lookup(duplicate_draws, duplicate_rows)
        redrawn_docs = _spread_draws(
            docs_with_draws.join(duplicate_draws, draw_name, "left_semi"), draw_name
        )
        docs_with_draws = docs_with_draws.join(
            duplicate_draws, draw_name, "left_anti"
        ).union(redrawn_docs)
        doc_sizes = doc_sizes.join(duplicate_draws, draw_name, "left_anti").unionByName(
            redrawn_docs.select(doc_sizes.columns)
        )
    sizes_with_tilts = left_join_results(
        doc_sizes.withColumnRenamed(draw_name, "draw"),
        prepare_lookup(tilts, source_rows),
        source=col("source"),
    )

    docs_with_plan = left_join_results(
        docs_with_draws,
        prepare_unsized_lookup(_build_rounding_plan(sizes_with_tilts, max_copies)),
        source=col("source"),
    )
    rounding_plan = col("copies")
    rate = _sampling_rate(rounding_plan["tilt"], max_copies)
    copies = floor(rate + draw)
    for correction in (rounding_plan[name] for name in _CORRECTIONS):
        corrected_copies = when(correction["upward"], ceil(rate)).otherwise(floor(rate))
        copies = when(
            _rounding_bucket(draw) <= correction["last_lot"], corrected_copies
        ).otherwise(copies)
    return docs_with_plan.withColumns({"copies": copies, "rate": rate}).drop(draw_name)


def materialise_mix(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Repeat each row by the number of copies that `mix_sources` assigns it, preserving the input columns."""
    mix = mix_sources(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        weights,
        **options,
    )
    return mix.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    return least(exp(tilt * col("size")), lit(float(max_copies)))


def _rounding_bucket(draw: Column) -> Column:
    """Return a bucket id that grows with document size and is otherwise independent of the rounding direction."""
    return floor(log2(col("size") + 1)) * _ROUNDING_BUCKETS + pmod(
        xxhash64(draw), lit(_ROUNDING_BUCKETS)
    )


def _spread_draws(duplicates: DataFrame, draw_name: str) -> DataFrame:
    """Space duplicate draws evenly over [0, 1). The ``tie`` column lets identical rows be numbered in parallel."""
    rows = duplicates.select(
        struct("*").alias("row"), draw_name, monotonically_increasing_id().alias("tie")
    )
    numbered = with_positions(
        rows, [xxhash64(col("row").cast("string")), "tie"], [draw_name]
    )
    adjusted_draw = (col(draw_name) + col("position") / col("total")) % 1
    return numbered.select(
        col("row").withField(draw_name, adjusted_draw).alias("row")
    ).select("row.*")


def _with_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Return each source's size statistics and token ``target``, allocating the budget by weighted water-filling."""
    totals = histogram.groupBy("source").agg(
        expr("sum(size * count) AS source_size"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(size) AS longest"),
        expr("sum(count) AS documents"),
    )
    weighted = left_join_results(
        totals,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        source=col("source"),
    )
    sources = write_aside(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    capacity = max_copies * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight > capacity
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target",
                least(col("weight") * tokens_per_weight, capacity.cast("double")),
            )
        tokens_per_weight = next_tokens_per_weight


def _solve_dual(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> tuple[DataFrame, int]:
    """Solve for each source's ``tilt`` and return the result along with its size for `prepare_lookup`.

    Uses Newton's method, falling back to geometric bisection when a step leaves the bracket.
    """
    saturated_tilt = when(col("target") <= 0, -_TILT_LIMIT).when(
        col("target") >= max_copies * col("source_size"), _TILT_LIMIT
    )

    def tilt_for_uniform_size(size: Column | str) -> Column:
        """Return the tilt that would meet the target if all documents had this size."""
        return saturated_tilt.otherwise(
            try_divide(log(try_divide("target", "source_size")), size)
        )

    source_columns = ("source", "source_size", "target")
    state, source_rows = store_and_measure(
        sources.select(
            *source_columns,
            tilt_for_uniform_size(2 * col("source_size") / col("documents")).alias(
                "tilt"
            ),
            least(
                tilt_for_uniform_size("shortest"), tilt_for_uniform_size("longest")
            ).alias("low"),
            greatest(
                tilt_for_uniform_size("shortest"), tilt_for_uniform_size("longest")
            ).alias("high"),
        )
    )
    rate = _sampling_rate(col("tilt"), max_copies)
    tilt = col("tilt")
    low = col("low")
    high = col("high")
    tokens = rate * col("size") * col("count")
    gradient = _fixed_point_sum(tokens) - col("target")
    curvature = _fixed_point_sum(when(rate < max_copies, tokens * col("size")))
    is_unconverged = F.abs("gradient") > TOLERANCE * col("target")
    newton_tilt = tilt - try_divide("gradient", "curvature")
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        signum(high) * sqrt(low * high)
    )
    for _ in range(MAX_NEWTON_STEPS):
        next_state = (
            left_join_results(
                histogram, prepare_lookup(state, source_rows), source=col("source")
            )
            .groupBy(*source_columns, "tilt", "low", "high")
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
            .withColumn("low", greatest(low, when(col("gradient") < 0, tilt)))
            .withColumn("high", least(high, when(col("gradient") > 0, tilt)))
            .withColumn("tilt", when(is_unconverged, next_tilt).otherwise(tilt))
            .withColumn("is_open", is_unconverged)
        )
        state, num_unconverged = store_with_observed_metric(
            next_state, "count_if(is_open)", write_aside
        )
        if not num_unconverged:
            return state.select(*source_columns, "tilt"), source_rows
    raise ArithmeticError(
        f"the rates of {num_unconverged} sources have not converged in {MAX_NEWTON_STEPS} Newton steps"
    )


def _fixed_point_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _build_rounding_plan(sizes_with_tilts: DataFrame, max_copies: int) -> DataFrame:
    """Build each source's plan for computing ``copies``: its tilt and the buckets to round entirely up or down.

    Stochastic rounding leaves a source slightly off target. The error is corrected using the shortest documents,
    since they allow the finest adjustments. The coarse correction may overshoot by as much as the fine one can undo.
    """
    rate = _sampling_rate(col("tilt"), max_copies)
    size = col("size")
    buckets = sizes_with_tilts.groupBy(
        "source",
        "source_size",
        "target",
        "tilt",
        _rounding_bucket(col("draw")).alias("lot"),
    ).agg(
        F.sum(size * floor(rate + col("draw"))).alias("taken"),
        F.sum(size * floor(rate)).alias("fewest"),
        F.sum(size * ceil(rate)).alias("most"),
    )
    source_window = Window.partitionBy("source")

    def sum_preceding_buckets(tokens: Column) -> Column:
        return F.sum(tokens).over(source_window.orderBy("lot")) - tokens

    token_deficit = col("missing")
    remaining_error = col("short")
    corrected_tokens = when(token_deficit > 0, col("most")).otherwise(col("fewest"))
    adjustment = F.abs(corrected_tokens - col("taken"))
    for name, allowed_overshoot in zip(
        _CORRECTIONS, (sum_preceding_buckets(col("most") - col("fewest")), lit(0))
    ):
        buckets = (
            buckets.withColumn(
                "missing", col("target") - F.sum("taken").over(source_window)
            )
            .withColumn(
                "short", F.abs(token_deficit) - sum_preceding_buckets(adjustment)
            )
            .withColumn(
                "helps",
                (remaining_error > 0)
                & (adjustment - remaining_error - allowed_overshoot < remaining_error),
            )
            .withColumn(
                "last_lot", F.max(expr("if(helps, lot, -1)")).over(source_window)
            )
            .withColumn(name, struct("last_lot", (token_deficit > 0).alias("upward")))
            .withColumn(
                "taken", when(col("helps"), corrected_tokens).otherwise(col("taken"))
            )
        )
    return buckets.select(
        "source", "source_size", "target", struct("tilt", *_CORRECTIONS).alias("copies")
    ).distinct()
