"""Reports on frequent and failing questions, normalized for case and whitespace."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    ltrim,
    pmod,
    row_number,
    when,
    xxhash64,
)

from turnmart.functions.ratios import exact_product
from turnmart.functions.text import normalize_question
from turnmart.functions.turns import BASELINE_VERSION, turn_passed
from turnmart.runtime import materialize

# Hash buckets per possible frequent question; keeps a typical bucket well below the threshold.
BUCKETS_PER_RANK = 8


def _turns_with_questions(staging: DataFrame) -> DataFrame:
    """Filter to turns with a non-blank query and add ``question`` and ``passed`` columns."""
    return staging.filter(ltrim("query", lit(" \t\r\n")) != "").withColumns(
        {"question": normalize_question(), "passed": turn_passed()}
    )


def top_failing(staging: DataFrame, places: int = 100) -> DataFrame:
    """Return the questions with the most failed turns.

    Only failed turns are shuffled for the ranking; the remaining metrics are then aggregated for
    the top-ranked questions only.
    """
    question_turns = _turns_with_questions(staging)
    rank_order = (desc("failed_turns"), "question")
    top_questions = (
        question_turns.filter(~col("passed"))
        .groupBy("question")
        .agg(count("*").alias("failed_turns"))
        .orderBy(*rank_order)
        .limit(places)
        .select(
            "question", row_number().over(Window.orderBy(*rank_order)).alias("place")
        )
    )
    return (
        question_turns.join(broadcast(top_questions), "question")
        .groupBy("question", "place")
        .agg(
            count("*").alias("turns"),
            count("passed").alias("judged_turns"),
            count_if(~col("passed")).alias("failed_turns"),
            count_distinct("thread_id").alias("threads"),
        )
    )


def regressions(
    staging: DataFrame,
    old: str = BASELINE_VERSION,
    new: str = "i1.0.1",
    min_judged: int = 3,
) -> DataFrame:
    """Compare per-question pass rates between versions ``old`` and ``new``.

    Only questions with at least ``min_judged`` evaluated turns in each version are included.
    """
    version = col("graph_version")
    agg_exprs = (
        agg_fn(when(version == name, col("passed"))).alias(f"{prefix}_{metric}")
        for prefix, name in (("old", old), ("new", new))
        for metric, agg_fn in (("judged", count), ("passed", count_if))
    )
    diff = exact_product("new_passed", "old_judged") - exact_product(
        "old_passed", "new_judged"
    )
    return (
        _turns_with_questions(staging.filter(version.isin(old, new)))
        .dropna(subset="passed")
        .groupBy("question")
        .agg(*agg_exprs)
        .filter(least("old_judged", "new_judged") >= min_judged)
        .withColumn(
            "outcome",
            when(diff < 0, "worse").when(diff > 0, "better").otherwise("same"),
        )
    )


def frequent(staging: DataFrame, min_share: Fraction = Fraction(1, 500)) -> DataFrame:
    """Find cache candidates: questions that make up at least ``min_share`` of non-blank queries.

    The first pass counts turns in a fixed number of hash buckets. A frequent question must fall in
    a frequent bucket, so the second pass computes exact question counts for those buckets only,
    which avoids shuffling the long tail. At most 1 / ``min_share`` buckets are broadcast.
    """
    bucket = pmod(xxhash64("question"), lit(int(BUCKETS_PER_RANK / min_share)))
    question_turns = _turns_with_questions(staging).withColumn("bucket", bucket)
    bucket_counts = materialize(question_turns.groupBy("bucket").count())
    total = bucket_counts.agg(F.sum("count")).scalar()
    is_frequent = col("count") * min_share.denominator >= total * min_share.numerator
    return (
        question_turns.join(
            broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
        )
        .groupBy("question")
        .count()
        .filter(is_frequent)
        .select(
            "question",
            col("count").alias("estimated_turns"),
            total.alias("total_turns"),
        )
    )
