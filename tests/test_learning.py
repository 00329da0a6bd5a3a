"""Tests for the ML queries, using held-out rows and injected cases. All people are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.learning.anomalies import account_anomaly_scores
from tallyhouse.learning.churn import churn_scores, cross_fitted_scores
from tallyhouse.learning.forecast import signup_forecast
from tallyhouse.learning.identities import (
    find_acceptable_pairs,
    candidate_pairs,
    compare_pairs,
    build_comparison_values,
    build_user_tables,
    resolve_user_identities,
    fit_match_probability,
)
from tallyhouse.learning.ratings import rating_predictions
from tallyhouse.learning.segments import user_segments
from tallyhouse.sources.raw import read_raw_tables
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_same_rows,
    rows_shuffled,
    run_sql,
    sample_dir,
    settings,
    write_tables,
)

SCORE_RANGES = {
    churn_scores: ("score", 0, 1),
    rating_predictions: ("predicted_rating", 1, 5),
    user_segments: ("segment", 0, 4),
    signup_forecast: ("forecast", 0, 1000),
    account_anomaly_scores: ("anomaly_score", 0, 1000),
    resolve_user_identities: ("accounts", 1, 1000),
}


@pytest.mark.parametrize("query", SCORE_RANGES)
def test_dirty_and_empty_tables_give_one_score_in_range_per_key(
    spark, dirty_dir, empty_dir, query
):
    column, low, high = SCORE_RANGES[query]
    dirty_rows = query(spark, dirty_dir).collect()
    empty_rows = query(spark, empty_dir).collect()
    assert len({row[0] for row in dirty_rows}) == len(dirty_rows) > 0
    assert all(low <= row[column] <= high for row in dirty_rows + empty_rows)


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark):
    scores = churn_scores(spark, sample_dir("sf0.01")).toPandas()
    cancelled = scores.score[scores.cancelled]
    retained = scores.score[~scores.cancelled]
    assert (cancelled.values[:, None] > retained.values).mean() >= 0.68
    assert scores.score.mean() == pytest.approx(scores.cancelled.mean(), abs=0.03)


def test_cross_fitted_score_does_not_depend_on_own_label(spark):
    def score_first_row(label):
        rows = [(0, label, 1.0)] + [(i, i % 3 == 0, float(i % 6)) for i in range(1, 60)]
        examples = spark.createDataFrame(rows, "key int, outcome boolean, x double")
        return (
            cross_fitted_scores(examples, "key", "outcome", 3)
            .where("key = 0")
            .first()
            .score
        )

    assert score_first_row(True) == pytest.approx(score_first_row(False), abs=1e-9)


def test_rating_predictions_outperform_mean_baseline(spark):
    rated = rating_predictions(spark, sample_dir("sf0.01")).where(
        "rating BETWEEN 1 AND 5"
    )
    rmse = F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2))
    assert rated.agg(rmse / F.stddev_pop("rating")).first()[0] <= 0.85


def test_feed_ratings_do_not_influence_predictions(spark, dirty_dir, tmp_path):
    tables = generate_dirty_tables(seed=1)
    tables["feed_subscription_details"] = [
        row | {"rating": 1} for row in tables["feed_subscription_details"]
    ]
    data_dirs = (dirty_dir, write_tables(tmp_path, **tables))
    assert_same_rows(
        *[rating_predictions(spark, d).drop("rating").collect() for d in data_dirs]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, scale):
    users = user_segments(spark, sample_dir(scale)).toPandas()
    points = np.column_stack([np.log(users.purchases), users.iloc[:, 2:5]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == users.segment).mean() >= 0.95
    assert ((points - centroids[users.segment]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_rare_buyers_get_own_segments_when_most_users_are_identical(
    spark, tmp_path, kinds
):
    revenues = [10.0] * 2000 + [10.01, 10.02, 10.03, 1000.0][: kinds - 1]
    purchases = [
        {"user_id": str(i), "revenue": revenue, "quantity": 1, "discount_amount": 0.1}
        for i, revenue in enumerate(revenues)
    ]
    segments = user_segments(
        spark, write_tables(tmp_path, raw_subscription_details=purchases)
    )
    assert segments.select("segment").distinct().count() == kinds


def test_forecast_outperforms_daily_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    _, [(daily_mean,)] = run_sql(
        data_dir,
        """SELECT count(*) / (DATE '2025-03-04' - min(day))
        FROM (SELECT make_timestamp(min(dt_current_timestamp) * 1000000)::DATE AS day
              FROM raw_user WHERE user_id IS NOT NULL GROUP BY user_id)
        WHERE day <= DATE '2025-03-03'""",
    )
    days = signup_forecast(spark, data_dir).toPandas()
    assert sorted(days.day) == [
        date(2025, 3, 4) + timedelta(offset) for offset in range(28)
    ]
    baseline_mae = (daily_mean - days.actual).abs().mean()
    assert (days.forecast - days.actual).abs().mean() <= 0.7 * baseline_mae


def test_forecast_extrapolates_trend_without_future_leakage(spark, tmp_path):
    cutoff = int(datetime(2025, 3, 3, tzinfo=UTC).timestamp())
    signups_by_offset = {offset: 70 + offset for offset in range(-69, 1)} | {1: 999}
    profiles = [
        {"user_id": f"{offset} {i}", "dt_current_timestamp": cutoff + offset * 86400}
        for offset, signups in signups_by_offset.items()
        for i in range(signups)
    ]
    days = sorted(
        signup_forecast(spark, write_tables(tmp_path, raw_user=profiles)).collect()
    )
    assert [day.actual for day in days] == [999] + [0] * 27
    assert [day.forecast for day in days] == pytest.approx(list(range(71, 99)))


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(0)
    card_counts = {f"usual {i}": rng.randint(1, 6) for i in range(500)} | {
        "unregistered": 6
    }
    purchases = {user_id: rng.randint(3, 12) for user_id in card_counts} | {
        "usual 0": 900
    }

    def build_card_rows(column, counts):
        return [
            {"user_id": u, column: f"{u}/{i}"} for u in counts for i in range(counts[u])
        ]

    data_dir = write_tables(
        tmp_path,
        raw_credit_card=build_card_rows("credit_card_number", card_counts),
        raw_stripe=build_card_rows("valid_card", card_counts | {"unregistered": 1}),
        raw_subscription_details=[
            {"user_id": u} for u, n in purchases.items() for _ in range(n)
        ],
    )
    top_anomalies = (
        account_anomaly_scores(spark, data_dir).orderBy(F.desc("anomaly_score")).take(2)
    )
    assert {row.user_id for row in top_anomalies} == {"usual 0", "unregistered"}
    assert {row.main_reason for row in top_anomalies} == {
        "purchases",
        "registered_cards",
    }


def test_merges_duplicate_accounts_but_not_households_or_chance_matches(
    spark, tmp_path
):
    rng = random.Random(0)

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    def generate_person():
        dob = date(1950, 1, 1) + timedelta(rng.randrange(15_000))
        names = {
            col: generate_word()
            for col in ("first_name", "last_name", "street_address")
        }
        ids = {
            col: str(rng.randrange(10**9))
            for col in ("zip_code", "social_insurance_number", "credit_card_number")
        }
        return (
            names
            | ids
            | {"date_of_birth": str(dob), "email": f"{generate_word()}@example.test"}
        )

    def generate_partial_match(original, *columns):
        return generate_person() | {col: original[col] for col in columns}

    accounts = {f"{i:03}": generate_person() for i in range(400)}
    expected = {uid: uid for uid in accounts}
    for i, (uid, original) in enumerate(list(accounts.items())):
        if i < 60:
            duplicate = generate_partial_match(
                original, "first_name", "date_of_birth", "zip_code"
            )
            duplicate["last_name"] = original["last_name"].upper() + (
                "x" if i % 5 else "-Wexley"
            )
            if i % 2:
                duplicate["social_insurance_number"] = original[
                    "social_insurance_number"
                ]
            accounts[f"{uid} again"] = duplicate | {
                "email": None,
                "dt_current_timestamp": 1,
            }
            expected[f"{uid} again"] = uid
        elif i < 160:
            household_columns = (
                "last_name",
                "street_address",
                "zip_code",
                "credit_card_number",
            )
            accounts[f"{uid} relative"] = generate_partial_match(
                original, *household_columns
            )
            expected[f"{uid} relative"] = f"{uid} relative"
        elif i < 300:
            original["credit_card_number"] = "1000"
        elif i < 305:
            accounts[f"{uid} stranger"] = generate_partial_match(
                original, "date_of_birth", "zip_code"
            )
            expected[f"{uid} stranger"] = f"{uid} stranger"

    rows = [account | {"user_id": uid} for uid, account in accounts.items()]
    cards = [row | {"dt_current_timestamp": None} for row in rows]
    data_dir = write_tables(tmp_path, raw_user=rows, raw_credit_card=cards)
    result = {
        row.user_id: row for row in resolve_user_identities(spark, data_dir).collect()
    }
    assert {uid: row.person_id for uid, row in result.items()} == expected
    merged = result["001"]
    assert merged.last_name == accounts["001 again"]["last_name"]
    assert merged.email == accounts["001"]["email"]
    assert merged.accounts == 2 and math.isclose(
        merged.match_probability, 1, abs_tol=0.01
    )


def test_finds_matches_despite_unrelated_user_in_block_and_does_not_merge_twins(
    spark, tmp_path
):
    def build_person(user_id, first, last, **overrides):
        defaults = {"date_of_birth": "1980-05-05", "zip_code": "11111"}
        return (
            defaults
            | {"user_id": user_id, "first_name": first, "last_name": last}
            | overrides
        )

    def build_twin(name, insurance_number):
        ids = {
            "social_insurance_number": insurance_number,
            "email": f"{name}@example.test",
        }
        return build_person(
            name, name, "Berg", zip_code="22222", street_address="1 Elm", **ids
        )

    rows = [
        build_person("a", "Tom", "Quill"),
        build_twin("Ann", "1"),
        build_twin("Ian", "2"),
    ]
    rows += [
        build_person("b", "Margaret", "Holloway"),
        build_person("c", "Margaret", "Holloway-Wexley"),
    ]
    rows += [build_person(f"copy {i}", "Test", "User") for i in range(5)]
    result = resolve_user_identities(
        spark, write_tables(tmp_path, raw_user=rows)
    ).collect()
    merged = {
        row.user_id: row.person_id for row in result if row.user_id != row.person_id
    }
    assert merged == {"c": "b"} | {f"copy {i}": "copy 0" for i in range(1, 5)}


def test_blocking_finds_every_plausible_pair_without_cross_join(spark, tmp_path):
    rng = random.Random(1)
    choices = {
        "first_name": [
            "Ann",
            "Anne",
            "Ian",
            "Margaret",
            "Margret",
            "Anne-Marie",
            "Bo",
            "Cy",
            None,
        ],
        "last_name": [
            "Berg",
            "Burg",
            "Holloway",
            "Holoways",
            "Lee Wexley",
            "Lee",
            "Ott",
            None,
        ],
        "date_of_birth": [f"1980-05-0{day}" for day in range(1, 8)] + [None],
        "zip_code": ["1", "2", "3", None],
    }
    rows = [
        {"user_id": str(i)}
        | {col: rng.choice(values) for col, values in choices.items()}
        for i in range(150)
    ]
    cards = [
        {"user_id": row["user_id"], "credit_card_number": "1000"} for row in rows[:100]
    ]
    data_dir = write_tables(tmp_path, raw_user=rows, raw_credit_card=cards)
    _, users, evidence = build_user_tables(read_raw_tables(spark, data_dir))
    ids = users.select("stand_in").distinct()
    all_pairs = ids.toDF("a").crossJoin(ids.toDF("b")).where("a < b")
    plausible = (
        compare_pairs(all_pairs, users, evidence).where("plausible")["a", "b"].collect()
    )
    candidates = candidate_pairs(users, evidence).collect()
    assert len(plausible) > 100 and set(plausible) <= set(candidates)
    assert len(candidates) < all_pairs.count() / 10


def test_matches_agree_with_brute_force_scoring(spark, tmp_path):
    rng = random.Random(2)

    def generate_person(user_id):
        first, last = ("".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(2))
        dob = date(1950, 1, 1) + timedelta(rng.randrange(15_000))
        numbers = {
            c: str(rng.randrange(10**9))
            for c in ("zip_code", "social_insurance_number")
        }
        names = {
            "first_name": first,
            "last_name": last,
            "email": f"{first}@example.test",
        }
        return names | numbers | {"user_id": user_id, "date_of_birth": str(dob)}

    rows = [generate_person(str(i)) for i in range(60)]
    first = rows[0]["first_name"]
    last = rows[0]["last_name"]
    overrides = [
        {"first_name": first + "x", "last_name": last + "xx", "date_of_birth": None},
        {"last_name": "Wexley", "date_of_birth": None},
        {"last_name": "Quill", "date_of_birth": "1900-01-01"},
        {"first_name": None, "last_name": None},
    ]
    rows += [
        rows[i] | override | {"user_id": f"{i} again"}
        for i, override in enumerate(overrides)
    ]
    rows += [
        generate_person(f"namesake {i}") | {"first_name": "Jo", "last_name": "Ott"}
        for i in range(9)
    ]
    data_dir = write_tables(tmp_path, raw_user=rows)
    result = resolve_user_identities(spark, data_dir).collect()
    merged = {
        (row.person_id, row.user_id) for row in result if row.user_id != row.person_id
    }
    assert merged == {(str(i), f"{i} again") for i in range(len(overrides))}

    _, users, evidence = build_user_tables(read_raw_tables(spark, data_dir))
    training_pairs = compare_pairs(candidate_pairs(users, evidence), users, evidence)
    probability = fit_match_probability(
        training_pairs, build_comparison_values(users, evidence)
    )
    ids = users.select("user_id")
    all_pairs = compare_pairs(
        ids.toDF("a").crossJoin(ids.toDF("b")).where("a < b"), users, evidence
    )
    assert merged == set(
        map(tuple, all_pairs.where(probability >= 0.9)["a", "b"].collect())
    )


def test_name_variants_do_not_multiply_shuffled_rows(spark, tmp_path):
    rows = [
        {
            "user_id": str(i),
            "first_name": f"Margaret{first_suffix}",
            "last_name": f"Holloway{last_suffix}",
            "date_of_birth": str(date(1950, 1, 1) + timedelta(i)),
            "social_insurance_number": str(i),
        }
        for i, (first_suffix, last_suffix) in enumerate(
            product("abcdefghijklmno", repeat=2)
        )
    ]
    rows.append(
        rows[0]
        | {"user_id": "again", "first_name": "Margaret", "last_name": "Holloway"}
    )
    data_dir = write_tables(tmp_path, raw_user=rows)
    _, users, evidence = build_user_tables(read_raw_tables(spark, data_dir))
    match_condition = F.expr("first_name AND last_name AND (birth_date OR insurance)")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        pairs = find_acceptable_pairs(
            build_comparison_values(users, evidence), match_condition
        )
        assert 0 < rows_shuffled(pairs) < 20 * len(rows)
        assert_same_rows(pairs.collect(), [("0", "again")])


def test_pairs_with_different_missing_fields_agree_with_brute_force_comparison(
    spark, tmp_path
):
    rng = random.Random(3)
    choices = {
        "first_name": ["Ann", "Anne", "Margaret", "Margret", "Anne-Marie", "", None],
        "last_name": [
            "Berg",
            "Burg",
            "Holloway",
            "Holoways",
            "Lee Wexley",
            "Lee",
            None,
        ],
        "date_of_birth": [f"1980-05-0{day}" for day in range(1, 8)] + [None] * 2,
        "social_insurance_number": [str(i) for i in range(80)] + [None] * 40,
        "zip_code": ["1", "2", "3", "4", None],
    }
    rows = [
        {"user_id": str(i % 120)}
        | {col: rng.choice(values) for col, values in choices.items()}
        for i in range(150)
    ]
    data_dir = write_tables(tmp_path, raw_user=rows)
    _, users, evidence = build_user_tables(read_raw_tables(spark, data_dir))
    match_condition = F.expr(
        "first_name AND last_name AND (birth_date OR birth_date IS NULL AND zip)"
        " OR insurance AND (first_name IS NULL OR last_name)"
        " OR insurance IS NULL AND first_name AND birth_date AND zip"
    )
    ids = users.select("stand_in").distinct()
    all_pairs = compare_pairs(
        ids.toDF("a").crossJoin(ids.toDF("b")).where("a < b"), users, evidence
    )
    expected = all_pairs.where(match_condition)["a", "b"].collect()
    assert len(expected) > 100
    actual = find_acceptable_pairs(
        build_comparison_values(users, evidence), match_condition
    )
    assert_same_rows(actual.collect(), expected)
