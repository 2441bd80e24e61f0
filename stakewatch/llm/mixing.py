"""Curriculum-based mixing of sources into one training sequence, using only built-in functions.

Training time runs from 0 to 1. A source's *schedule* lists its weight at two or more equally
spaced times, with linear interpolation between them. The schedule's integral sets the source's
share of the word budget, and its shape sets when those words are used. A document is placed at the
time at which its source's cumulative demand reaches it, so sorting by that time interleaves the
sources in the scheduled proportions without processing them all in one place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.rows import (
    left_join_results,
    row_key,
    text_or_empty,
    unique_column_name,
)
from stakewatch.operators.cumulative import with_running_totals
from stakewatch.operators.lineage import materialize

BUDGET = 1.5
MAX_EPOCHS = 2
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _source_key() -> Column:
    """Return a non-null key that preserves source ordering, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source, schedule``, assigning schedules round-robin to sorted sources, null last."""
    sources = documents.select("source").distinct()
    keyed_sources = sources.select(
        "source", _source_key().alias("name"), F.lit(1).alias("n")
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("running_n") - 1) % len(schedules)).cast("int")
    ranked = with_running_totals(keyed_sources, [], ["name"], ["n"])
    return ranked.select(
        "source", F.get(schedule_array, schedule_index).alias("schedule")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative ``integral`` per point and total ``weight``."""
    validation_sql = """CASE
        WHEN size(schedule) > 1 AND forall(schedule, w -> w >= 0 AND w < double('infinity'))
        THEN CAST(schedule AS ARRAY<DOUBLE>)
        ELSE raise_error('A schedule needs two or more finite weights, none negative.') END"""
    integral_sql = """aggregate(
        sequence(1, size(schedule) - 1), array(0D),
        (sums, i) -> array_append(
            sums, sums[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / (size(schedule) - 1)))"""
    return (
        schedules.groupBy(_source_key().alias("name"))
        .agg(F.max(F.expr(validation_sql)).alias("schedule"))
        .withColumn("integral", F.expr(integral_sql))
        .withColumn("weight", F.element_at("integral", -1))
    )


def _allocate_budget(
    word_counts: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at their epoch cap.

    Sources reach the cap in order of size-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a lower bound on the words per unit weight. The largest bound is exact.
    """
    totals = word_counts.groupBy("name").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        totals.join(_integrate_schedules(schedules), "name", "left").fillna(
            {"weight": 0}
        )
    )
    saturation_order = [F.try_divide("source_size", "weight").asc_nulls_last(), "name"]
    (words_per_weight,) = (
        with_running_totals(sources, [], saturation_order, ["source_size", "weight"])
        .filter("weight > 0")
        .selectExpr(f"""max(try_divide(
                {budget}D * total_source_size - {max_epochs} * (running_source_size - source_size),
                total_weight - running_weight + weight))""")
        .first()
    )
    uncapped_target = F.col("weight") * (words_per_weight or 0.0)
    target = F.least(uncapped_target, max_epochs * F.col("source_size").cast("double"))
    return sources.select(
        "name", "source_size", "schedule", "integral", target.alias("target")
    )


def _invert_cumulative_demand(words: Column) -> Column:
    """Solve a quadratic for the time at which a source's cumulative demand reaches ``words``."""
    schedule = F.col("schedule")
    integral = F.col("integral")
    num_segments = F.size(schedule) - 1
    area = words / F.col("target") * F.element_at(integral, -1)
    segment = F.size(F.filter(integral, lambda cum_area: cum_area < area)) - 1
    w_start = F.get(schedule, segment)
    w_end = F.get(schedule, segment + 1)
    residual = (area - F.get(integral, segment)) * num_segments
    w_at_root = F.sqrt(
        F.greatest(w_start * w_start + 2 * (w_end - w_start) * residual, F.lit(0.0))
    )
    return (segment + 2 * residual / (w_start + w_at_root)) / num_segments


def place_documents(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return each row's ``doc_id, source, size, source_size, target, taken`` and ``positions`` in time.

    ``schedules`` has ``source`` and ``schedule`` columns. The mix contains ``budget`` times the
    corpus word count, with at most ``max_epochs`` passes over any source. Each source is read in
    hash order, and a copy is included if its midpoint is within the source's ``target``. Total
    ``taken`` words are therefore within half a document of the target, and reruns are deterministic.

    Null is treated as a regular source. Sources without a schedule contribute nothing. Null and
    empty texts have no words and no positions. Long texts are never truncated. Rows with the same
    id, text and source each count, and share their positions. Empty input returns no rows. Other
    columns are ignored.
    """
    placements = _compute_placements(documents, schedules, budget, max_epochs)
    keyed_documents = documents.select(
        "doc_id", "source", _placement_key().alias("placement")
    )
    return left_join_results(keyed_documents, F.col("placement"), placements).drop(
        "placement"
    )


def _placement_key() -> Column:
    return F.concat(row_key(), _source_key())


def _compute_placements(
    documents: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    word_counts = materialize(
        documents.select(
            _placement_key().alias("key"),
            _source_key().alias("name"),
            F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
        .groupBy("key", "name", "size")
        .agg(F.sum("size").alias("words"))
    )
    targets = _allocate_budget(word_counts, schedules, budget, max_epochs)
    hashed = word_counts.withColumn("draw", F.xxhash64("key"))
    running_totals = with_running_totals(hashed, ["name"], ["draw", "key"], ["words"])

    midpoint = F.col("running_words") - F.col("words") / 2
    midpoints = F.array(
        *(epoch * F.col("source_size") + midpoint for epoch in range(max_epochs))
    )
    selected_midpoints = F.filter(
        midpoints, lambda words: (F.col("size") > 0) & (words < F.col("target"))
    )
    with_targets = left_join_results(running_totals, F.col("name"), targets)
    return with_targets.withColumn(
        "positions", F.transform(selected_midpoints, _invert_cumulative_demand)
    ).selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )


def build_training_sequence(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return one row per copy selected by :func:`place_documents`, with ``epoch`` and ``position``.

    Rows are range-partitioned and sorted by position, so output files can be read sequentially.
    Ties are broken by source and id. Existing ``epoch`` and ``position`` columns are replaced, and
    all other columns pass through.
    """
    positions_col = unique_column_name("positions", documents.columns)
    placements = _compute_placements(documents, schedules, budget, max_epochs)
    positions = materialize(
        placements.select("key", F.col("positions").alias(positions_col))
    )
    with_positions = left_join_results(
        documents.drop("epoch", "position"), _placement_key(), positions
    )
    exploded = with_positions.select(
        "*", F.posexplode(positions_col).alias("epoch", "position")
    ).drop(positions_col)
    return exploded.orderBy("position", "source", "doc_id")
