"""Test ML models against reference implementations or by their accuracy on holdout turns."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_rows_equal, to_sorted_rows
from tests.rows import (
    january_timestamp,
    document,
    january_date,
    read_rows,
    create_staging_df,
    turn,
    make_evaluation,
)
from turnmart.learning import queries
from turnmart.learning.failure import fit_failure_model, predict_failures
from turnmart.learning.forecast import forecast_week
from turnmart.learning.latency import fit_latency_regression
from turnmart.learning.routing import fit_router, load_router, predict_routes
from turnmart.learning.topics import summarize_topics
from turnmart.schema import TOKEN_COUNTS, TURN_KEY
from turnmart.sources.datasets import daily_load


def elements(row, array_column):
    return [element for element in row[array_column] or () if element]


def reference_reliability(rows, iterations):
    votes = defaultdict(dict)
    for row in rows:
        for evaluation in elements(row, "evaluations"):
            item = (*(row[name] for name in TURN_KEY), evaluation["node_name"])
            name, passed = evaluation["evaluator_name"], evaluation["overall_success"]
            if None not in (*item, name, passed):
                votes[item][name] = votes[item].get(name, True) and passed
    items = [item for item in votes.values() if len(item) > 1]
    posteriors, estimates = [np.mean(list(item.values())) for item in items], {}
    for _ in range(iterations if items else 0):
        prior = sum(posteriors) / len(posteriors)
        for name in {name for item in items for name in item}:
            ratings = [
                (item[name], posterior)
                for item, posterior in zip(items, posteriors)
                if name in item
            ]
            pos_weight = sum(posterior for _, posterior in ratings)
            true_pos = 1 + sum(posterior for passed, posterior in ratings if passed)
            true_neg = 1 + sum(
                1 - posterior for passed, posterior in ratings if not passed
            )
            estimates[name] = (
                len(ratings),
                true_pos / (2 + pos_weight),
                true_neg / (2 + len(ratings) - pos_weight),
                prior,
            )
        posteriors = []
        for item in items:
            pos_weight, neg_weight = prior, 1 - prior
            for name, passed in item.items():
                _, sensitivity, specificity, _ = estimates[name]
                pos_weight *= sensitivity if passed else 1 - sensitivity
                neg_weight *= 1 - specificity if passed else specificity
            posteriors.append(pos_weight / (pos_weight + neg_weight))
    return [(name, *metrics) for name, metrics in estimates.items()]


def test_reliability_matches_reference_implementation(spark, data_dir):
    expected = reference_reliability(read_rows(data_dir, "daily_load"), 20)
    assert_rows_equal(queries.evaluator_reliability(spark, data_dir), expected)


def test_latency_coefficients_match_least_squares(spark, data_dir):
    samples_by_version = defaultdict(list)
    for row in read_rows(data_dir, "daily_load"):
        tokens = (
            row["graph_total_prompt_tokens"],
            row["graph_total_completion_tokens"],
        )
        sample = (1, *tokens, len(row["retrieved_docs"] or ()), row["graph_latency_ms"])
        if None not in sample:
            samples_by_version[row["graph_version"]].append(sample)
    expected = []
    for version, samples in samples_by_version.items():
        if len(samples) >= 100:
            features, latency = np.hsplit(np.array(samples), [4])
            coefficients, (sum_squared_error,), *_ = np.linalg.lstsq(
                features, latency[:, 0]
            )
            expected.append(
                (
                    version,
                    len(samples),
                    *coefficients,
                    math.sqrt(sum_squared_error / len(samples)),
                )
            )
    assert_rows_equal(queries.latency_model(spark, data_dir), expected)


def test_latency_coefficients_are_null_for_rank_deficient_features(spark):
    def make_latency_turn(version, prompt_tokens, completion_tokens, doc_count):
        tokens = {
            "graph_total_prompt_tokens": prompt_tokens,
            "graph_total_completion_tokens": completion_tokens,
        }
        fields = {
            "graph_latency_ms": prompt_tokens % 7,
            "retrieved_docs": [None] * doc_count,
        }
        return turn("a", None, graph_version=version, **tokens, **fields)

    turns = [make_latency_turn("constant", n, n * n, 3) for n in range(100)]
    turns += [
        make_latency_turn("collinear", n * 97, n * 291 + n % 5 + 1, n % 5)
        for n in range(100)
    ]
    turns += [make_latency_turn("too few", n, n * n, n % 5) for n in range(99)]
    coefficients_df = fit_latency_regression(create_staging_df(spark, *turns))
    assert_rows_equal(
        coefficients_df,
        [(version, 100, *[None] * 5) for version in ("constant", "collinear")],
    )


def test_calibration_matches_isotonic_regression(spark, data_dir):
    labels_by_score = defaultdict(list)
    for row in read_rows(data_dir, "daily_load"):
        scores = {doc["score"] for doc in elements(row, "retrieved_docs")} - {None}
        flags = {
            evaluation["document_relevance"]
            for evaluation in elements(row, "evaluations")
        } - {None}
        if scores and flags:
            labels_by_score[max(scores)].append(all(flags))
    counts = [
        (score, len(labels), sum(labels))
        for score, labels in sorted(labels_by_score.items())
    ]
    cum_turns, cum_relevant = (
        np.cumsum([0, *(count[i] for count in counts)]) for i in (1, 2)
    )

    def compute_isotonic_estimate(index):
        """Return the max over starts of the min over ends of the mean of intervals containing index."""
        starts = np.s_[: index + 1, None]
        ends = np.s_[None, index + 1 :]
        return (
            (
                (cum_relevant[ends] - cum_relevant[starts])
                / (cum_turns[ends] - cum_turns[starts])
            )
            .min(axis=1)
            .max()
        )

    expected = [
        (*count, compute_isotonic_estimate(index)) for index, count in enumerate(counts)
    ]
    assert_rows_equal(queries.score_calibration(spark, data_dir), expected)


def held_out(data_dir):
    start_times = (row["timestamp_start"] for row in read_rows(data_dir, "daily_load"))
    return sum(start.date() >= queries.HOLDOUT_START for start in start_times if start)


def test_failure_model_meets_auc_and_calibration_thresholds_on_holdout(spark, folders):
    predictions = queries.turn_failure_model(spark, folders["sample"]).collect()
    assert len(predictions) == held_out(folders["sample"])
    assert all(0 <= row.failure_probability <= 1 for row in predictions)
    failed_scores, passed_scores = (
        np.array(
            [row.failure_probability for row in predictions if row.failed is label]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(failed_scores[:, None] - passed_scores).mean() + 1) / 2
    assert roc_auc >= 0.62
    labeled_scores = np.concatenate([failed_scores, passed_scores])
    assert abs(labeled_scores.mean() - len(failed_scores) / len(labeled_scores)) <= 0.1


def test_failure_model_has_no_leakage_from_evaluation_fields(spark, folders):
    base_turn = turn("a", january_timestamp(1), retrieved_docs=[document("a")])
    eval_metrics = {
        "total_latency_ms": 1e6,
        "evaluation_latency_ms": 1e6,
        "eval_total_prompt_tokens": 1,
    }
    evaluated_turn = {
        **base_turn,
        **eval_metrics,
        "timestamp_end": january_timestamp(9),
        "evaluations": [make_evaluation("", None, False)],
    }
    turns_df = create_staging_df(
        spark, base_turn, evaluated_turn, {"thread_id": "nothing known"}
    )
    predictions = predict_failures(
        fit_failure_model(daily_load(spark, folders["awkward"])), turns_df
    ).collect()
    assert predictions[0].failure_probability == predictions[1].failure_probability
    assert 0 <= predictions[2].failure_probability <= 1


@pytest.mark.parametrize(
    ("verdicts", "expected"), [([], 0.5), ([True] * 3, 0.2), ([False], 2 / 3)]
)
def test_failure_model_falls_back_to_base_rate(spark, verdicts, expected):
    history = (
        turn(
            "a", january_timestamp(1), evaluations=[make_evaluation("router", None, v)]
        )
        for v in verdicts
    )
    predictions_df = predict_failures(
        fit_failure_model(create_staging_df(spark, *history)),
        create_staging_df(spark, turn("b", january_timestamp(2))),
    )
    assert_rows_equal(predictions_df.select("failure_probability"), [(expected,)])


def test_route_model_beats_majority_class_baseline_on_holdout(spark, folders):
    predictions = queries.route_model(spark, folders["sample"]).collect()
    assert len(predictions) == held_out(folders["sample"])
    labeled_rows = [row for row in predictions if row.router_class is not None]
    correct_count = sum(row.router_class == row.predicted_class for row in labeled_rows)
    majority_count = max(Counter(row.router_class for row in labeled_rows).values())
    assert (correct_count - majority_count) / len(labeled_rows) >= 0.15


def test_saved_route_model_reproduces_predictions_in_new_session(
    spark, folders, tmp_path
):
    for dataset in ("empty", "sample"):
        predictions_df = queries.route_model(
            spark, folders[dataset], folder=str(tmp_path)
        )
    session = spark.newSession()
    holdout_df = daily_load(session, folders["sample"]).filter(
        "timestamp_start >= '2025-03-24 0:0:0Z'"
    )
    assert_rows_equal(
        predict_routes(load_router(session, str(tmp_path)), holdout_df), predictions_df
    )


def make_question_turn(query, *classes, passed=True):
    evaluations = [
        make_evaluation("router", None, passed, classification=name) for name in classes
    ]
    return turn("a", january_timestamp(1), query=query, evaluations=evaluations)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        (
            [
                make_question_turn("straße", None, "road", "x"),
                *[make_question_turn("hello", "")] * 2,
            ],
            ["road", "road", ""],
        ),
        ([make_question_turn(None, "only")], ["only"] * 3),
        ([make_question_turn("unclassified", None)], [None] * 3),
    ],
)
def test_reloaded_route_model_is_case_insensitive(spark, tmp_path, history, expected):
    fit_router(create_staging_df(spark, *history)).save(str(tmp_path / "model"))
    turns_df = create_staging_df(
        spark,
        make_question_turn("Straße?"),
        make_question_turn("STRASSE?"),
        make_question_turn(None, "never seen"),
    )
    predictions_df = predict_routes(
        PipelineModel.load(str(tmp_path / "model")), turns_df
    )
    assert [row.predicted_class for row in predictions_df.collect()] == expected


def test_route_model_learns_rare_words_in_large_vocabulary(spark):
    common_text = " ".join(f"w{n}" for n in range(2**18 + 1))
    history = [
        make_question_turn(common_text, "a"),
        make_question_turn(common_text, "b"),
        make_question_turn("seldom", "a"),
        make_question_turn("rare", "b"),
    ]
    model = fit_router(create_staging_df(spark, *history))
    predictions_df = predict_routes(model, create_staging_df(spark, *history[2:]))
    assert [row.predicted_class for row in predictions_df.collect()] == ["a", "b"]


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, data_dir):
    tokens_by_day = Counter()
    for row in read_rows(data_dir, "daily_load"):
        if start := row["timestamp_start"]:
            tokens_by_day[start.date()] += sum(
                row[name] or 0 for name in TOKEN_COUNTS.values()
            )
    forecast_df = queries.token_forecast(spark, data_dir)
    days = [date(2025, 3, day) for day in range(24, 31)]
    expected = [
        (day, tokens_by_day[day], tokens_by_day[day - timedelta(7)]) for day in days
    ]
    assert_rows_equal(forecast_df.drop("forecast_tokens"), expected)

    actual, baseline, forecast = np.array(forecast_df.drop("day").collect()).T
    assert (forecast >= 0).all()
    max_error = max(1.5 * abs(baseline - actual).sum(), actual.sum() / 10)
    assert abs(forecast - actual).sum() <= max_error


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark):
    history = [
        turn("a", january_timestamp(day))
        for day in range(1, 15)
        for _ in range(day % 7)
    ]
    future_turns = [turn("a", january_timestamp(15, "00:00"))] * 50
    forecast_df = forecast_week(
        create_staging_df(spark, *history, *future_turns), january_date(15)
    )
    expected = [(january_date(day), day % 7 * 4e6) for day in range(15, 22)]
    assert_rows_equal(forecast_df.select("day", "forecast_tokens"), expected)


def test_forecast_uses_ninth_week_of_history_but_ignores_epoch_timestamps(spark):
    def run_forecast(*extra_days_ago):
        turns = (
            turn("a", january_timestamp(15) - timedelta(days))
            for days in (*range(1, 57), *extra_days_ago)
        )
        return to_sorted_rows(
            forecast_week(create_staging_df(spark, *turns), january_date(15))
        )

    baseline = run_forecast()
    assert abs(run_forecast(*[63] * 9)[0][-1] / baseline[0][-1] - 1) > 0.1
    assert_rows_equal(
        run_forecast(*[(january_date(15) - date(1970, 1, 1)).days] * 900), baseline
    )


def test_topics_cover_all_questions_with_words_in_large_vocabulary(spark):
    turns = [make_question_turn(f"w{n} w{(n + 1) % 40_000}") for n in range(40_000)]
    topics_df = summarize_topics(
        create_staging_df(
            spark, *turns, make_question_turn("unheard"), make_question_turn("?")
        ),
        iterations=2,
    )
    assert_rows_equal(topics_df.filter("topic IS NULL").select("turns"), [(1,)])


def test_topic_model_recovers_synthetic_topics(spark):
    words_by_outcome = {
        True: "invoice refund price card".split(),
        False: "crash error login bug".split(),
    }
    turns = [
        make_question_turn(f"The {first} and {second}?", None, passed=passed)
        for passed, words in words_by_outcome.items()
        for first in words
        for second in words
    ]
    topics_df = summarize_topics(
        create_staging_df(
            spark, *turns, make_question_turn(None), make_question_turn("?!")
        ),
        2,
        shown_words=4,
    )
    topics_by_pass_pct = {row.pass_pct: row for row in topics_df.collect()}
    for passed, words in words_by_outcome.items():
        assert sorted(
            topics_by_pass_pct[100 * passed].typical_words.split(", ")
        ) == sorted(words)
        assert topics_by_pass_pct[100 * passed].turns == 16
    assert (topics_by_pass_pct[None].topic, topics_by_pass_pct[None].turns) == (None, 2)


def test_topic_counts_sum_to_total_turns(spark, data_dir):
    turn_counts = to_sorted_rows(
        queries.question_topics(spark, data_dir).select("turns")
    )
    assert sum(count for (count,) in turn_counts) == len(
        read_rows(data_dir, "daily_load")
    )
