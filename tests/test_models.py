"""Tests comparing models with dense solvers, brute-force search and baselines on held-out games."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hoopmart.definitions import with_shared_ctes
from hoopmart.models import shooting_styles, shot_making, team_strength, win_probability
from hoopmart.models.shooting_styles import SHARE_COLUMNS
from tests.support import deliveries
from tests.support.compare import to_sorted_rows, run_sql
from tests.support.deliveries import (
    make_game_row,
    make_play,
    make_shot,
    make_shot_document,
)

MARGINS_SQL = """
SELECT a.team_id AS team, b.team_id AS opponent, a.pts::INT - b.pts AS margin
FROM team_rows a JOIN team_rows b USING (game_id)
WHERE a.team_id <> b.team_id AND margin IS NOT NULL
  AND a.team_id IN (SELECT id FROM teams) AND b.team_id IN (SELECT id FROM teams)
  AND game_id IN (SELECT game_id FROM team_rows GROUP BY ALL HAVING count(*) = 2)"""

LOCATED_SHOTS_SQL = """
SELECT game_id, event_id, player_id, shot_made, game_date >= '2025-03-01' AS later,
       sqrt(loc_x ^ 2 + loc_y ^ 2) AS r, least(floor(r / 50), 6) AS band,
       CASE WHEN r < 40 THEN 'basket' WHEN r < 140 THEN 'short'
            WHEN abs(loc_x::BIGINT) >= 220 AND loc_y <= 92 THEN 'corner'
            WHEN r < 237.5 THEN 'mid' ELSE 'long' END || '_share' AS share
FROM shots LEFT JOIN game_dates USING (game_id) WHERE r IS NOT NULL"""

DECIDED_TIMELINES_SQL = """
SELECT game_id, htm_pts, vtm_pts, home_won, game_date >= '2025-03-01' AS later,
       sign(lead) || ' ' || least(period, 4) AS band
FROM timeline JOIN game_dates USING (game_id) JOIN (
    SELECT game_id, (arg_min(wl, seq) = 'W')::INT AS home_won FROM game_rows
    WHERE contains(matchup, 'vs.') AND wl IN ('W', 'L') GROUP BY game_id
) USING (game_id)"""


@pytest.fixture(params=["large_folder", "sample_folder", "hostile_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_query(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, with_shared_ctes(sql)).to_pandas()


def load_shot_profiles(folder: str, min_shots: int) -> pd.DataFrame:
    shots_df = run_query(folder, LOCATED_SHOTS_SQL)
    counts_df = pd.crosstab(shots_df.player_id, shots_df.share).reindex(
        columns=SHARE_COLUMNS, fill_value=0
    )
    counts_df = counts_df[counts_df.sum(axis=1) >= min_shots]
    return counts_df.div(counts_df.sum(axis=1), axis=0)


def with_baseline(df: pd.DataFrame, label_col: str) -> pd.DataFrame:
    """Return held-out rows with a `baseline` column: the smoothed training rate for their band."""
    train_by_band = df[df.later.eq(False)].groupby("band")[label_col]
    holdout_df = df[df.later.eq(True)]
    rates = (train_by_band.sum() + 1) / (train_by_band.count() + 2)
    return holdout_df.assign(baseline=holdout_df.band.map(rates).fillna(0.5))


def test_team_ratings_match_dense_solver(spark, folder):
    ratings_df = team_strength.team_strength_ratings(spark, folder).toPandas()
    assert sorted(ratings_df.team_id) == sorted(
        run_query(folder, "SELECT id FROM teams").id
    )
    team_index = {team: i for i, team in enumerate(ratings_df.team_id)}
    matrix = 5 * np.eye(len(team_index))
    margins = np.zeros(len(team_index))
    for team, opponent, margin in run_query(folder, MARGINS_SQL).itertuples(
        index=False
    ):
        matrix[team_index[team], [team_index[team], team_index[opponent]]] += [1, -1]
        margins[team_index[team]] += margin
    assert list(ratings_df.games) == list(matrix.diagonal() - 5)
    assert list(ratings_df.rating) == pytest.approx(
        100 + np.linalg.solve(matrix, margins), rel=1e-4
    )


def test_similar_shooters_match_brute_force_search(spark, folder, hostile_folder):
    min_shots = 5 if folder == hostile_folder else 50
    profiles_df = load_shot_profiles(folder, min_shots)
    points = profiles_df.to_numpy()
    player_index = {player: i for i, player in enumerate(profiles_df.index)}
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)

    actual = to_sorted_rows(
        shooting_styles.similar_shooters(spark, folder, min_shots=min_shots)
    )
    assert [row[:2] for row in actual] == [
        (p, rank) for p in sorted(player_index) for rank in range(1, 6)
    ]
    for player, rank, neighbour, distance in actual:
        assert distance == pytest.approx(
            distances[player_index[player], player_index[neighbour]]
        )
        assert distance == pytest.approx(
            sorted_distances[player_index[player], rank - 1]
        )


def test_shot_profile_clusters_converge_with_low_inertia(
    spark, folder, hostile_folder, tmp_path
):
    min_shots = 5 if folder == hostile_folder else 50
    centroids_path = str(tmp_path / "centres")
    clustered_df = shooting_styles.shot_profile_clusters(
        spark, folder, centroids_path, min_shots
    )
    actual_df = clustered_df.toPandas().set_index("player_id").sort_index()
    points = actual_df[list(SHARE_COLUMNS)].to_numpy()
    assert points == pytest.approx(load_shot_profiles(folder, min_shots).to_numpy())

    centroids_df = actual_df.groupby("cluster")[list(SHARE_COLUMNS)].mean()
    assert list(centroids_df.index) == [0, 1, 2, 3]
    saved_df = pd.read_parquet(centroids_path).sort_values("cluster")
    assert saved_df[list(SHARE_COLUMNS)].to_numpy() == pytest.approx(
        centroids_df.to_numpy()
    )
    distances = np.linalg.norm(points[:, None] - centroids_df.to_numpy()[None], axis=2)
    assigned_distances = distances[np.arange(len(points)), actual_df.cluster]
    assert np.all(assigned_distances <= distances.min(axis=1) + 0.02)
    if len(points) >= 100:
        assert np.sum(assigned_distances**2) <= 0.35 * np.sum(
            (points - points.mean(axis=0)) ** 2
        )


def test_clustering_handles_fewer_players_than_clusters(spark, land):
    feeds = land(shot_chart=[make_shot_document(1, make_shot("g", 1, "p", 0, 0))])
    clustered_df = shooting_styles.shot_profile_clusters(
        spark, feeds.folder, min_shots=1
    )
    assert to_sorted_rows(clustered_df, "player_id", "basket_share", "cluster") == [
        ("p", 1.0, 0)
    ]
    land(shot_chart=[make_shot_document(2, make_shot("g", 2, "q", 0, 300))])
    clustered_df = shooting_styles.shot_profile_clusters(
        spark, feeds.folder, min_shots=1
    )
    assert to_sorted_rows(clustered_df, "cluster") == [(0,), (1,)]


def test_shot_model_is_no_worse_than_distance_band_baseline(
    spark, folder, hostile_folder
):
    shots_df = run_query(folder, LOCATED_SHOTS_SQL)
    holdout_df = with_baseline(shots_df[shots_df.shot_made.isin([0, 1])], "shot_made")
    predictions_df = shot_making.shot_make_model(spark, folder).toPandas()
    scored_df = holdout_df.merge(predictions_df, validate="one_to_one")
    assert len(scored_df) == len(holdout_df) == len(predictions_df) > 0
    assert scored_df.make_probability.between(0, 1, inclusive="neither").all()

    def log_loss(probability: pd.Series) -> float:
        return -np.log(
            np.where(scored_df.shot_made == 1, probability, 1 - probability)
        ).mean()

    # Outcomes in the adversarial dataset are random, so there is no signal to learn.
    if folder != hostile_folder:
        assert log_loss(scored_df.make_probability) <= 1.01 * log_loss(
            scored_df.baseline
        )


def test_win_model_is_no_worse_than_lead_and_period_baseline(
    spark, folder, hostile_folder
):
    holdout_df = with_baseline(run_query(folder, DECIDED_TIMELINES_SQL), "home_won")
    predictions_df = win_probability.win_probability_model(spark, folder).toPandas()
    scored_df = holdout_df.merge(predictions_df, validate="one_to_one")
    assert len(scored_df) == len(holdout_df) == len(predictions_df) > 0
    assert scored_df.home_win_probability.between(0, 1).all()

    def brier_score(probability: pd.Series) -> float:
        return ((probability - scored_df.home_won) ** 2).mean()

    if folder != hostile_folder:
        assert brier_score(scored_df.home_win_probability) <= 1.02 * brier_score(
            scored_df.baseline
        )


def write_two_games(folder, holdout_outcome: int) -> str:
    """Write a training game and a held-out game whose shot and result are `holdout_outcome`."""
    games = {"early": ("2025-02-28", 1), "later": ("2025-03-01", holdout_outcome)}
    feeds = {"league_games": [], "shot_chart": [], "play_by_play": []}
    for seq, (game_id, (game_date, outcome)) in enumerate(games.items()):
        game_fields = {"game_date": game_date, "wl": "W" if outcome else "L"}
        feeds["league_games"].append(
            make_game_row(seq, game_id, "H", "H vs. V", **game_fields)
        )
        feeds["shot_chart"].append(
            make_shot_document(seq, make_shot(game_id, 1, "p", 30, 90, outcome))
        )
        feeds["play_by_play"].append(make_play(seq, game_id, "0 - 2"))
    return deliveries.land(folder, **feeds)


@pytest.mark.parametrize(
    "model", [shot_making.shot_make_model, win_probability.win_probability_model]
)
class TestLearningOnlyFromThePast:
    def test_holdout_labels_do_not_leak_into_predictions(self, spark, tmp_path, model):
        prob_if_lost, prob_if_won = (
            model(spark, write_two_games(tmp_path / str(n), n)).first()[-1]
            for n in (0, 1)
        )
        assert prob_if_lost == pytest.approx(prob_if_won) and prob_if_won > 0.5

    def test_probability_defaults_to_half_without_training_data(
        self, spark, tmp_path, model
    ):
        model_path = tmp_path / "model"
        scored_df = model(
            spark, write_two_games(tmp_path, 1), str(model_path), split=date(2020, 1, 1)
        )
        assert [row[-1] for row in scored_df.collect()] == [0.5, 0.5]
        assert model_path.is_dir()


@pytest.mark.parametrize(
    "job",
    [
        team_strength.team_strength_ratings,
        shooting_styles.similar_shooters,
        shooting_styles.shot_profile_clusters,
        shot_making.shot_make_model,
        win_probability.win_probability_model,
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()
