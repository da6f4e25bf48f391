"""Tests that compare estimates with exact results and evaluate models on held-out rows."""

from __future__ import annotations

import bisect
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from filmlake.analytics import estimates, models, overviews
from filmlake.plans.common_sql import FILMS, build_query
from filmlake.sources.inputs import read_bronze
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_df,
    collect_rows,
    run_sql,
    write_inputs,
)

TRAINED = awkward.UNKNOWN_ID[:-1] + "0"
HELD_OUT = awkward.UNKNOWN_ID


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return read_bronze(spark, data_dir)


@pytest.fixture(scope="module")
def films(data_dir):
    return run_sql(
        build_query("SELECT seq, budget_x, genres FROM films", FILMS), data_dir
    ).to_pandas()


def mask_held_out_values(bronze, **replacements):
    masked_columns = {
        name: when(models.held_out(), value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return bronze.withColumns(masked_columns)


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def any_data_dir(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)
    return data_dir


def test_distinct_actor_estimates_are_within_five_percent(spark, any_data_dir):
    exact_query = build_query(
        """SELECT level, genre_name, year, count(*) AS films, len(list_distinct(flatten(list(actors)))) AS actors
        FROM (SELECT 'genre_year' AS level, unnest(genres) AS genre_name, year, actors FROM films WHERE year > 0
              UNION ALL SELECT 'genre', unnest(genres), NULL, actors FROM films
              UNION ALL SELECT 'all', NULL, NULL, actors FROM films) entries
        WHERE len(entries.actors) > 0 GROUP BY ALL""",
        FILMS,
    )
    expected_by_group = {
        tuple(row.values())[:3]: row
        for row in run_sql(exact_query, any_data_dir).to_pylist()
    }
    for row in collect_rows(
        estimates.estimate_distinct_actors(read_bronze(spark, any_data_dir))
    ):
        expected = expected_by_group.pop((row["level"], row["genre_name"], row["year"]))
        assert row["movie_count"] == expected["films"]
        assert abs(row["actor_estimate"] - expected["actors"]) <= max(
            2, 0.05 * expected["actors"]
        )
    assert not expected_by_group


def test_revenue_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_data_dir
):
    exact_query = build_query(
        """SELECT genre, list(revenue ORDER BY revenue)
        FROM (SELECT unnest(genres) AS genre, revenue FROM films WHERE revenue IS NOT NULL) GROUP BY genre""",
        FILMS,
    )
    revenues_by_genre = dict(
        row.values() for row in run_sql(exact_query, any_data_dir).to_pylist()
    )
    for row in collect_rows(
        estimates.estimate_revenue_quantiles(read_bronze(spark, any_data_dir))
    ):
        revenues = revenues_by_genre.pop(row["genre_name"])
        count = len(revenues)
        tolerance = 0.005 * len(revenues) + 1
        assert row["movie_count"] == count
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect.bisect_left(revenues, row[name]) + 1
            max_rank = bisect.bisect_right(revenues, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not revenues_by_genre


def test_revenue_model_beats_mean_return_baseline_without_label_leakage(bronze, films):
    predictions = models.predict_revenue(bronze)
    rows = predictions.toPandas().merge(films)
    assert len(rows) == (films.budget_x > 0).sum()
    with_revenue = rows[rows.revenue > 0]
    training = with_revenue[~with_revenue.held_out]
    holdout = with_revenue[with_revenue.held_out]
    baseline = holdout.budget_x * np.exp(
        np.log(training.revenue / training.budget_x).mean()
    )

    def log_rmse(predicted):
        return np.sqrt((np.log(predicted / holdout.revenue) ** 2).mean())

    assert log_rmse(holdout.predicted_revenue) <= 0.7 * log_rmse(baseline)
    masked_predictions = models.predict_revenue(
        mask_held_out_values(bronze, revenue=1.0)
    )
    assert_same_rows(masked_predictions.drop("revenue"), predictions.drop("revenue"))


def test_profitability_model_meets_auc_and_calibration_targets_without_leakage(bronze):
    predictions = models.predict_profitable(bronze)
    holdout = predictions.where("held_out AND profitable IS NOT NULL").toPandas()
    n_pos = holdout.profitable.sum()
    n_neg = (~holdout.profitable).sum()
    roc_auc = (
        holdout.probability.rank()[holdout.profitable].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.72
    assert abs(holdout.probability.mean() - holdout.profitable.mean()) <= 0.05

    masked_predictions = models.predict_profitable(
        mask_held_out_values(bronze, revenue=1.0).withColumn("score", lit(1.0))
    )
    assert_same_rows(
        masked_predictions.drop("profitable"), predictions.drop("profitable")
    )


def test_genre_suggestions_beat_most_common_genre_baseline_without_label_leakage(
    bronze, films
):
    suggestions = overviews.suggest_genres(bronze)
    rows = suggestions.where("has_genre").toPandas().merge(films)
    baseline_genre = Counter(
        genre for genres in rows[~rows.held_out].genres for genre in genres
    ).most_common(1)[0][0]
    holdout = rows[rows.held_out]
    accuracy = np.mean(
        [
            suggested in genres
            for suggested, genres in zip(holdout.suggested_genre, holdout.genres)
        ]
    )
    assert (
        accuracy
        >= np.mean([baseline_genre in genres for genres in holdout.genres]) + 0.3
    )

    masked_suggestions = overviews.suggest_genres(
        mask_held_out_values(bronze, genre="Secret")
    )
    assert_same_rows(
        masked_suggestions.drop("has_genre"), suggestions.drop("has_genre")
    )


def test_segments_are_compact_and_assign_films_to_nearest_centroid(bronze):
    rows = models.segment_films(bronze).toPandas()
    features = rows[["budget_z", "revenue_z", "score_z"]]
    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    assert sorted(rows.segment.unique()) == list(range(6))
    distances = (
        (features.values[:, None] - features.groupby(rows.segment).mean().values) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.97
    assert (
        distances[rows.index, rows.segment].sum() <= 0.35 * (features.values**2).sum()
    )


def test_all_six_segments_are_used_on_three_tight_clusters(spark):
    rng = random.Random(13)
    features = [
        [center * (1 + rng.random() / 1000) for _ in range(3)]
        for center in (10, 30, 90)
        for _ in range(100)
    ]
    films = [
        make_bronze_row(seq, "Film", budget_x=a, revenue=b, score=c)
        for seq, (a, b, c) in enumerate(features)
    ]
    segmented = models.segment_films(make_df(spark, "bronze_movies", films))
    assert {row["segment"] for row in collect_rows(segmented)} == set(range(6))


def test_revenue_model_learns_category_outside_1500_most_frequent(spark):
    films = [
        make_bronze_row(seq, "Film", uuid=TRAINED, country=str(seq % 1500))
        for seq in range(9000)
    ]
    films += [
        make_bronze_row(-seq, "Hit", uuid=TRAINED, country="rare", revenue=30_000.0)
        for seq in range(1, 6)
    ]
    predictions = models.predict_revenue(make_df(spark, "bronze_movies", films))
    assert predictions.where("seq = -1").first().predicted_revenue > 3_000


def test_film_with_only_terms_outside_5000_most_frequent_gets_a_theme(spark):
    plots = [
        " ".join(f"word{group}x{i}" for i in range(100)) for group in range(50)
    ] * 3 + ["scarce"] * 2
    films = [
        make_bronze_row(seq, "Film", overview=plot) for seq, plot in enumerate(plots)
    ]
    themes = collect_rows(
        overviews.find_themes(make_df(spark, "bronze_movies", films), themes=3)
    )
    assert sum(row["movie_count"] for row in themes if row["theme"] is not None) == len(
        films
    )


def test_themes_recover_synthetic_topics(spark):
    rng = random.Random(12)
    topics = {
        name: [f"{name}{i}" for i in range(8)] for name in ("sea", "space", "farm")
    }
    plots = [
        (name, "the " + " ".join(rng.sample(words, 5)))
        for name, words in topics.items()
        for _ in range(40)
    ]
    films = [
        make_bronze_row(seq, name, overview=plot)
        for seq, (name, plot) in enumerate([*plots, ("silent", None)])
    ]
    themes = collect_rows(
        overviews.find_themes(
            make_df(spark, "bronze_movies", films), themes=3, max_share=0.5
        )
    )
    actual = {
        row["top_movie"]: (sorted((row["words"] or "").split()), row["total_revenue"])
        for row in themes
    }
    assert actual == {name: (words, 40 * 300) for name, words in topics.items()} | {
        "silent": ([], 300)
    }


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_bronze_row(1, "Only held out", uuid=HELD_OUT)],
        [
            make_bronze_row(1, "Alone", uuid=TRAINED),
            make_bronze_row(
                2, None, uuid=HELD_OUT, **awkward.NULL_RECORD | {"budget_x": 1e-300}
            ),
        ],
        [
            *awkward.BRONZE,
            make_bronze_row(
                99, "Huge", uuid=TRAINED, budget_x=1e300, revenue=1e-300, score=-1e9
            ),
        ],
    ],
    ids=["empty", "untrained", "single", "awkward"],
)
def test_models_return_valid_predictions_with_little_or_no_training_data(
    spark, tmp_path, rows
):
    bronze = read_bronze(spark, write_inputs(tmp_path, bronze_movies=rows))
    revenues = [
        row["predicted_revenue"] for row in collect_rows(models.predict_revenue(bronze))
    ]
    assert len(revenues) == sum((row["budget_x"] or 0) > 0 for row in rows)
    assert all(0 < revenue < float("inf") for revenue in revenues)
    probabilities = [
        row["probability"] for row in collect_rows(models.predict_profitable(bronze))
    ]
    assert len(probabilities) == len(rows) and all(
        0 <= probability <= 1 for probability in probabilities
    )
    assert all(
        row["segment"] in range(6) for row in collect_rows(models.segment_films(bronze))
    )
    assert all(
        bool(row["suggested_genre"]) == (len(rows) > 1)
        for row in collect_rows(overviews.suggest_genres(bronze))
    )
    assert sum(
        row["movie_count"] for row in collect_rows(overviews.find_themes(bronze))
    ) == len(rows)
