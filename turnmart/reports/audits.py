"""Data quality audits for the raw logs and the tables derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from turnmart.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    start_day,
    time_bucket,
    utc_day,
)
from turnmart.functions.ratios import percent
from turnmart.functions.turns import evaluation_count, turn_number
from turnmart.models.pricing import with_turn_prices
from turnmart.operators.joins import broadcast_if_small, union_by_name
from turnmart.operators.ordered import find_gaps, with_preceding_aggregate
from turnmart.operators.unnest import evaluations
from turnmart.runtime import materialize
from turnmart.schema import CONVERSATION_KEY, LATENCIES, TOKEN_COUNTS, TURN_KEY


def evaluation_coverage(turns: DataFrame, evals: DataFrame | None = None) -> DataFrame:
    """Compute the percentage of turns evaluated in any delivery, per day and version.

    Accepts either the staging table alone, or the turn and evaluation fact tables.
    """
    rows = turns.withColumns({"day": start_day(), "turn": lit(True)})
    if evals is None:
        rows = rows.withColumn("evaluated", evaluation_count() > 0)
    else:
        rows = union_by_name(
            [rows, evals.select(*TURN_KEY, lit(True).alias("evaluated"))]
        )
    deliveries = rows.groupBy("day", "graph_version", *TURN_KEY).agg(
        F.count("turn").alias("turns"), (count_if("evaluated") > 0).alias("evaluated")
    )
    # Each key now has at most one row per day and version, so redeliveries cannot skew the window.
    any_evaluated = bool_or("evaluated").over(Window.partitionBy(*TURN_KEY))
    return (
        deliveries.withColumn(
            "evaluated_turns", col("turns") * any_evaluated.cast("int")
        )
        .groupBy("day", "graph_version")
        .agg(*(F.sum(name).alias(name) for name in ("turns", "evaluated_turns")))
        .filter(col("turns") > 0)
        .withColumn("coverage_pct", percent("evaluated_turns", "turns"))
    )


def evaluation_lag(evals: DataFrame) -> DataFrame:
    """Compute each evaluator's turn-to-evaluation lag in days, to help size the lookback window."""
    eval_rows = evaluations(evals, "evaluator_name", "timestamp", keep=[start_day()])
    lag = datediff(utc_day("timestamp"), "day").alias("lag_days")
    lag_counts = eval_rows.groupBy("evaluator_name", lag).agg(
        F.count("*").alias("evaluations")
    )
    non_null_count = F.sum(when(col("lag_days").isNotNull(), col("evaluations")))
    evaluator_window = Window.partitionBy("evaluator_name")
    running_count = non_null_count.over(
        evaluator_window.orderBy(asc_nulls_first("lag_days"))
    )
    return lag_counts.withColumn(
        "cumulative_pct", percent(running_count, non_null_count.over(evaluator_window))
    )


def token_mismatches(staging: DataFrame) -> DataFrame:
    """Find deliveries whose billed evaluation tokens are null or differ from the itemized sum."""

    def sum_eval_tokens(token_type: str) -> Column:
        counts = col(f"evaluations.{token_type}_tokens")
        zero = lit(0).cast("long")
        total = aggregate(counts, zero, lambda acc, count: acc + coalesce(count, zero))
        return coalesce(total, zero)

    token_columns, is_mismatch = {}, lit(False)
    for token_type in ("prompt", "completion"):
        token_columns[f"reported_{token_type}"] = col(
            TOKEN_COUNTS[f"eval_{token_type}"]
        )
        token_columns[f"summed_{token_type}"] = sum_eval_tokens(token_type)
        is_mismatch |= col(f"reported_{token_type}") != col(f"summed_{token_type}")
    return (
        staging.withColumns(token_columns)
        .select(*CONVERSATION_KEY, turn_number(), "timestamp_start", *token_columns)
        .filter(~is_mismatch.eqNullSafe(False))
        .withColumn("problem", when(is_mismatch, "mismatch").otherwise("unreported"))
    )


def missing_turns(staging: DataFrame) -> DataFrame:
    """Find gaps in each conversation's turn numbers, which indicate turns that never arrived."""
    valid_turns = staging.dropna(subset=CONVERSATION_KEY).filter(col("turn_index") >= 0)
    turn_numbers = valid_turns.select(*CONVERSATION_KEY, turn_number())
    return find_gaps(turn_numbers, CONVERSATION_KEY, "turn_index").select(
        *CONVERSATION_KEY,
        col("first").alias("first_missing"),
        col("last").alias("last_missing"),
        (col("last") - col("first") + 1).alias("missing_count"),
    )


def load_lateness(staging: DataFrame) -> DataFrame:
    """Report each load's maximum arrival delay and the rows a strict high-water mark would skip.

    ``new_turns_skipped`` measures actual data loss: turns that first appear in the load and whose
    rows in that load would all be skipped.
    """
    start = col("timestamp_start")
    loaded_micros = unix_micros("loaded_at")
    loads = staging.groupBy("loaded_at").agg(
        F.count("*").alias("rows_loaded"),
        F.max(start).alias("latest"),
        (F.max(loaded_micros - unix_micros(start)) / MICROS_PER_SECOND).alias(
            "max_delay_s"
        ),
    )
    day_bucket = time_bucket("loaded_at", SECONDS_PER_DAY)
    loads = materialize(
        with_preceding_aggregate(
            loads, "mark", F.max, col("latest"), order="loaded_at", block=day_bucket
        )
    )
    # Find each turn's first load and its latest start timestamp within that load.
    first_load = F.max(struct(-loaded_micros, start, "loaded_at")).alias("debut")
    first_loads = (
        staging.groupBy(*TURN_KEY)
        .agg(first_load)
        .select("debut.*")
        .select("loaded_at", start)
    )
    candidates = union_by_name(
        [staging.select("loaded_at", start), first_loads.withColumn("debut", lit(True))]
    )
    skipped = (
        candidates.join(broadcast_if_small(loads.dropna(subset="mark")), "loaded_at")
        .filter(start.isNull() | (start <= col("mark")))
        .groupBy("loaded_at")
        .agg(
            count_if(col("debut").isNull()).alias("rows_skipped"),
            F.count("debut").alias("new_turns_skipped"),
        )
    )
    return loads.join(skipped, "loaded_at", "left").select(
        "loaded_at",
        "rows_loaded",
        "mark",
        *(
            zeroifnull(name).alias(name)
            for name in ("rows_skipped", "new_turns_skipped")
        ),
        "max_delay_s",
    )


def field_completeness(turns: DataFrame) -> DataFrame:
    """Count turns with null or negative values per day, version and logged field.

    Detects releases that stop logging a field, which the marts would silently ignore.
    """
    negative_checks = {
        name: col(name) < 0 for name in (*LATENCIES, *TOKEN_COUNTS.values())
    }
    field_stats = (
        struct(
            lit(name).alias("field"),
            F.count("*").alias("turns"),
            count_if(isnull(name)).alias("missing_turns"),
            count_if(negative_checks.get(name, lit(False))).alias("negative_turns"),
        )
        for name in (*TURN_KEY, "timestamp_end", "query", "response", *negative_checks)
    )
    return (
        turns.groupBy(start_day(), "graph_version")
        .agg(array(*field_stats).alias("fields"))
        .select("day", "graph_version", inline("fields"))
        .withColumn("missing_pct", percent("missing_turns", "turns"))
    )


def redelivery_conflicts(turns: DataFrame) -> DataFrame:
    """Count redelivered turns with conflicting values, per field.

    Exact duplicates are safe to drop; with conflicts, it matters which row deduplication keeps.
    Fields are compared by 64-bit hash to avoid shuffling text.
    """
    timestamp_fields = ("timestamp_start", "timestamp_end")
    fields = (
        "graph_version",
        *timestamp_fields,
        "query",
        "response",
        *LATENCIES,
        *TOKEN_COUNTS.values(),
    )
    hashed = turns.select(*TURN_KEY, *(xxhash64(name).alias(name) for name in fields))
    conflicts_by_key = hashed.groupBy(*TURN_KEY).agg(
        F.count("*").alias("deliveries"),
        *((F.min(name) != F.max(name)).alias(name) for name in fields),
    )
    return (
        conflicts_by_key.filter(col("deliveries") > 1)
        .unpivot([], list(fields), "field", "differs")
        .groupBy("field")
        .agg(
            F.count("*").alias("redelivered_turns"),
            count_if("differs").alias("conflicts"),
        )
        .withColumn("conflict_pct", percent("conflicts", "redelivered_turns"))
    )


def fact_checks(
    turns: DataFrame, docs: DataFrame, evals: DataFrame, prices: DataFrame | None = None
) -> DataFrame:
    """Run six integrity checks on the three fact tables, counting violations and rows checked.

    A single aggregation over the keys of all three tables detects both duplicates and orphans.
    """
    turn_rows = with_turn_prices(turns, prices).select(
        *TURN_KEY,
        lit(True).alias("turns"),
        (col("timestamp_end") < col("timestamp_start")).alias("reversed"),
        col("graph_prompt_price").isNull().alias("unpriced"),
    )
    rows = union_by_name(
        [
            turn_rows,
            docs.select(*TURN_KEY, lit(True).alias("docs")),
            evals.select(*TURN_KEY, lit(True).alias("evals")),
        ]
    )
    flag_columns = [name for name in rows.columns if name not in TURN_KEY]
    counts_by_key = rows.groupBy(*TURN_KEY).agg(
        *(count_if(name).alias(name) for name in flag_columns)
    )

    turn_count = col("turns")
    has_null_key = greatest(*(col(name).isNull() for name in TURN_KEY))
    checks = {
        "duplicate_turn_key": (when(turn_count > 1, turn_count - 1), "turns"),
        "null_turn_key": (when(has_null_key, turn_count), "turns"),
        "end_before_start": (col("reversed"), "turns"),
        "unpriced_turn": (col("unpriced"), "turns"),
        "orphan_document": (when(turn_count == 0, col("docs")), "docs"),
        "orphan_evaluation": (when(turn_count == 0, col("evals")), "evals"),
    }
    results = (
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(violations)).alias("violations"),
            zeroifnull(F.sum(rows_checked)).alias("rows_checked"),
        )
        for name, (violations, rows_checked) in checks.items()
    )
    return counts_by_key.agg(array(*results).alias("checks")).select(inline("checks"))


def stale_groups(turns: DataFrame, cost_mart: DataFrame) -> DataFrame:
    """Find groups whose turn counts differ between the cost mart and the turn fact table.

    The lookback window misses turns that moved out of older days, and merges never delete groups.
    """
    count_sources = [
        turns.select(start_day(), "graph_version", lit(1).alias("fact_turns")),
        cost_mart.select("date", "graph_version", "query_count").toDF(
            "day", "graph_version", "mart_turns"
        ),
    ]
    mart_count = col("mart_turns")
    fact_count = col("fact_turns")
    problem = (
        when(fact_count == 0, "emptied")
        .when(mart_count == 0, "missing")
        .otherwise("stale")
    )
    return (
        union_by_name(count_sources)
        .groupBy("day", "graph_version")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("mart_turns", "fact_turns")
            )
        )
        .filter(mart_count != fact_count)
        .withColumn("problem", problem)
    )
