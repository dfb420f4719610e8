"""Check jobs against plain Python reference implementations that share no code or SQL with them."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import count, product
from statistics import fmean, stdev

import pytest

from stargauge.models.bias import BiasModel
from stargauge.operators.drift import SplitRowCounts
from stargauge.plans import (
    effects,
    evaluation,
    exploration,
    streams,
    study,
)
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_SCHEMA, create_local_dataframe
from tests.awkward import WEEK_SECONDS, make_edge_case_tables
from tests.brute_force import TERMS, to_keyed_ratings, round_to_week, parse_release_year
from tests.support import assert_rows, interrupt_commit, write_tables

TABLES = make_edge_case_tables()
RATINGS = TABLES["ratings"]
PROBE = TABLES["probe_ratings"]
TITLES = {item: title for item, title, _ in TABLES["movies"]}
GENRES = {item: genres for item, _, genres in TABLES["movies"]}
EVENTS = {event_id: tuple(event) for event_id, *event, _ in TABLES["rating_feed"]}
GRID = [step / 4 for step in range(41)]


def with_keys(rows):
    return [
        row._asdict() | {"genre": GENRES.get(row.item)}
        for row in to_keyed_ratings((*r, TITLES.get(r[1])) for r in rows)
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def calendar_year(ts):
    return datetime.fromtimestamp(ts, UTC).year


TRAIN, TEST = with_keys(RATINGS), with_keys(PROBE)


class SinglePassModel:
    """Reference model that fits each term once on the residuals of earlier terms. Missing effects default to zero."""

    def __init__(self, rows=TRAIN, terms=TERMS, lam=5, **lam_overrides):
        self.mu = fmean(row["rating"] for row in rows)
        self.effects = {}
        self.counts = {term: Counter(row[term] for row in rows) for term in terms}
        residuals = [row["rating"] - self.mu for row in rows]
        for term in terms:
            self.effects[term] = effect = Counter()
            for row, residual in zip(rows, residuals):
                effect[row[term]] += residual / (
                    self.counts[term][row[term]] + lam_overrides.get(term, lam)
                )
            residuals = [
                residual - effect[row[term]] for row, residual in zip(rows, residuals)
            ]

    def seen(self, row):
        return tuple(row[term] in keys for term, keys in self.counts.items())

    def known(self, rows=TEST):
        return [row for row in rows if all(self.seen(row))]

    def predict(self, row):
        return self.mu + sum(effect[row[term]] for term, effect in self.effects.items())

    def rmse(self, rows):
        return math.sqrt(
            fmean((row["rating"] - self.predict(row)) ** 2 for row in rows)
        )


KNOWN_IDS = SinglePassModel(terms=TERMS[:2]).known()
KNOWN_WEEKS = SinglePassModel(terms=("item", "user", "week")).known()


def with_best_flag(rows):
    best = min(rows, key=lambda row: (row[-1], row))
    return [(*row, row == best) for row in rows]


def test_genre_summary(spark, awkward_dir):
    rows_by_genre, expected = defaultdict(list), []
    for row in TRAIN:
        for genre in {
            token.strip(" ").lower() for token in (row["genre"] or "").split("|")
        } - {""} or {None}:
            rows_by_genre[genre].append(row)
    for genre, rows in rows_by_genre.items():
        ratings = [row["rating"] for row in rows]
        distinct_counts = [
            len({row[key] for row in rows} - {None}) for key in ("item", "user")
        ]
        expected.append(
            (genre, len(rows), *distinct_counts, fmean(ratings), stdev(ratings))
        )
    assert_rows(exploration.genre_summary(spark, awkward_dir), expected)


def test_rating_by_rate_decile(spark, awkward_dir):
    items = []
    for item, rows in group_rows(RATINGS, lambda row: row[1]).items():
        year = parse_release_year(TITLES.get(item)) or 0
        ratings = [row[2] for row in rows if row[2] is not None]
        if 1993 <= year <= 2017 and ratings:
            items.append((len(rows) / (2018 - year), item, fmean(ratings)))
    deciles = group_rows(
        items, lambda item: 1 + 10 * sorted(items).index(item) // len(items)
    )
    expected = [
        (
            decile,
            len(group),
            min(group)[0],
            max(group)[0],
            fmean(item[2] for item in group),
        )
        for decile, group in deciles.items()
    ]
    assert_rows(exploration.rating_by_rate_decile(spark, awkward_dir), expected)


def test_best_and_worst_items(spark, awkward_dir):
    expected = []
    for lam, (side, sign) in product([0, 5], [("best", -1), ("worst", 1)]):
        model = SinglePassModel(terms=["item"], lam=lam)
        effect, counts = model.effects["item"], model.counts["item"]
        items = sorted(
            effect.keys() - {None},
            key=lambda item: (sign * round(effect[item], 9), item),
        )[:10]
        expected += [
            (lam, side, rank, item, TITLES.get(item), counts[item], effect[item])
            for rank, item in enumerate(items, 1)
        ]
    assert_rows(effects.best_and_worst_items(spark, awkward_dir), expected)


def test_effect_ablation(spark, awkward_dir):
    models = {
        excluded: SinglePassModel(terms=[term for term in TERMS if term != excluded])
        for excluded in ("none", *TERMS)
    }
    expected = [
        (excluded, len(KNOWN_WEEKS), model.rmse(KNOWN_WEEKS))
        for excluded, model in models.items()
    ]
    assert_rows(evaluation.effect_ablation(spark, awkward_dir), expected)


def test_genre_effect_gain(spark, awkward_dir):
    term_sets = (TERMS, (*TERMS, "genre"))
    expected = [
        (
            lam,
            *[
                SinglePassModel(terms=terms, lam=lam).rmse(KNOWN_WEEKS)
                for terms in term_sets
            ],
        )
        for lam in GRID
    ]
    assert_rows(evaluation.genre_effect_gain(spark, awkward_dir), expected)


def test_yearly_backtest(spark, awkward_dir):
    rows_by_year = group_rows(
        (row for row in RATINGS if None not in row[2:]),
        lambda row: calendar_year(row[3]),
    )
    train_rows, expected = [], []
    for year in sorted(rows_by_year):
        rows = with_keys(rows_by_year[year])
        if train_rows:
            model = SinglePassModel(train_rows, TERMS[:3])
            baseline = SinglePassModel(train_rows, [])
            n_cold = len(rows) - len(model.known(rows))
            expected.append(
                (
                    year,
                    len(train_rows),
                    len(rows),
                    n_cold,
                    model.rmse(rows),
                    baseline.rmse(rows),
                )
            )
        train_rows += rows
    assert_rows(evaluation.yearly_backtest(spark, awkward_dir), expected)


def test_error_by_coverage(spark, awkward_dir):
    model = SinglePassModel()
    errors = [
        (flags, len(rows), model.rmse(rows))
        for flags, rows in group_rows(TEST, model.seen).items()
    ]
    expected = [
        (*flags, n, error if all(flags) else None, error) for flags, n, error in errors
    ]
    assert_rows(evaluation.error_by_coverage(spark, awkward_dir), expected)


def test_error_by_support(spark, awkward_dir):
    unregularized = SinglePassModel(terms=TERMS[:2], lam=0)
    regularized = SinglePassModel(terms=TERMS[:2])
    buckets = group_rows(
        KNOWN_IDS,
        lambda row: tuple(
            10 ** (len(str(n[row[key]])) - 1) for key, n in unregularized.counts.items()
        ),
    )
    expected = [
        (*supports, len(rows), unregularized.rmse(rows), regularized.rmse(rows))
        for supports, rows in buckets.items()
    ]
    assert_rows(evaluation.error_by_support(spark, awkward_dir), expected)


def test_prediction_calibration(spark, awkward_dir):
    model = SinglePassModel()
    expected = [
        (
            bucket,
            len(rows),
            fmean(map(model.predict, rows)),
            fmean(row["rating"] for row in rows),
        )
        for bucket, rows in group_rows(
            KNOWN_WEEKS, lambda row: math.floor(2 * model.predict(row) + 0.5) / 2
        ).items()
    ]
    assert_rows(evaluation.prediction_calibration(spark, awkward_dir), expected)


def test_audit_scans_each_split_once_for_all_facets(spark):
    scan_counters = [spark.sparkContext.accumulator(0) for _ in range(2)]

    def create_counting_df(rows, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return create_local_dataframe(spark, rows, RATING_SCHEMA).mapInArrow(
            count_rows, RATING_SCHEMA
        )

    years_df = create_local_dataframe(spark, [], "item_id BIGINT, release_year INT")
    split_counts = SplitRowCounts(
        *map(create_counting_df, [RATINGS, PROBE], scan_counters), years_df
    )
    assert split_counts.compared().count() == 7 and split_counts.train_sums.count() > 0
    assert [counter.value for counter in scan_counters] == [len(RATINGS), len(PROBE)]


@pytest.mark.parametrize(
    ("events", "winner"),
    [
        (PROBE, "candidate"),
        ([(user, item, 50.0, ts) for user, item, _, ts in PROBE], "current"),
        ([], "current"),
    ],
    ids=["better", "worse", "the same"],
)
def test_retrain_and_promote(spark, tmp_path, events, winner):
    feed = 2 * [
        (event_id, *event, datetime(2018, 1, 1))
        for event_id, event in enumerate(events)
    ]
    data_dir = write_tables(tmp_path / "data", TABLES | {"rating_feed": feed})
    output_dir = str(tmp_path / "out")
    with interrupt_commit(f"{output_dir}/comparison"):
        study.retrain_and_promote(spark, data_dir, output_dir)
    assert BiasModel.load(spark, f"{output_dir}/model").n == len(TRAIN)

    training_sets = {"current": TRAIN, "candidate": TRAIN + with_keys(events)}
    expected = []
    for name, rows in training_sets.items():
        model = SinglePassModel(rows)
        n_cold = len(TEST) - len(model.known())
        expected.append(
            (
                name,
                len(rows),
                model.mu,
                len(TEST),
                n_cold,
                model.rmse(TEST),
                name == winner,
            )
        )
    for _ in range(2):
        assert_rows(study.retrain_and_promote(spark, data_dir, output_dir), expected)
    saved_counts = [
        BiasModel.load(spark, f"{output_dir}/{name}").n
        for name in ("models/current", "models/candidate", "model")
    ]
    assert saved_counts == [
        len(training_sets[name]) for name in ("current", "candidate", winner)
    ]


def test_live_model_is_replaced_only_by_a_better_model(spark, tmp_path):
    def retrain(rating_fn):
        feed = [
            (event_id, *row[:2], rating_fn(row), row[3], datetime(2018, 1, 1))
            for event_id, row in zip(event_ids, PROBE)
        ]
        result = study.retrain_and_promote(
            spark, write_tables(data_dir, {"rating_feed": feed}), output_dir
        )
        return (
            dict(result.select("model", "is_live").collect()),
            BiasModel.load(spark, f"{output_dir}/model").n,
        )

    data_dir = write_tables(tmp_path / "data", TABLES | {"rating_feed": []})
    output_dir = str(tmp_path / "out")
    event_ids = count()
    effects.publish_final_model(spark, data_dir, output_dir)
    assert retrain(lambda row: row[2]) == (
        {"current": False, "candidate": True},
        len(TRAIN + TEST),
    )
    assert retrain(lambda row: 50.0) == (
        {"live": True, "current": False, "candidate": False},
        len(TRAIN + TEST),
    )
    with pytest.raises(ValueError, match="but this job needs"):
        study.retrain_and_promote(spark, data_dir, output_dir, lam=3.0)


def test_weekly_and_outcome_streams_share_output_dir(spark, awkward_dir, tmp_path):
    weekly_means, most_rated = [], []
    for week, events in group_rows(
        (e for e in EVENTS.values() if e[3] is not None), lambda e: round_to_week(e[3])
    ).items():
        if ratings := [event[2] for event in events if event[2] is not None]:
            weekly_means.append((week, len(ratings), fmean(ratings)))
        counts = Counter(event[1] for event in events if event[1] is not None)
        top_items = sorted(counts, key=lambda item: (-counts[item], item))[:10]
        most_rated += [
            (week, rank, item, TITLES.get(item), counts[item])
            for rank, item in enumerate(top_items, 1)
        ]
    assert_rows(
        streams.stream_weekly_mean(spark, awkward_dir, str(tmp_path)), weekly_means
    )
    assert_rows(
        streams.stream_most_rated(spark, awkward_dir, str(tmp_path)), most_rated
    )

    sorted_events = sorted(
        (event[3], event_id, *event[:3])
        for event_id, event in EVENTS.items()
        if None not in event
    )
    outcomes = []
    for request_id, *pair, request_ts in TABLES["score_requests"]:
        matches = [
            e
            for e in sorted_events
            if list(e[2:4]) == pair
            and request_ts is not None
            and 0 <= e[0] - request_ts <= WEEK_SECONDS
        ]
        outcomes += [
            (request_id, event_id, rating, ts - request_ts)
            for ts, event_id, *_, rating in matches[:1]
        ]
    assert_rows(
        streams.stream_request_outcomes(spark, awkward_dir, str(tmp_path)), outcomes
    )

    latest_ratings = defaultdict(dict)
    for *_, user, item, ratings in sorted_events:
        latest_ratings[item][user] = ratings
    expected = [
        (item, len(ratings), fmean(ratings.values()))
        for item, ratings in latest_ratings.items()
    ]
    assert_rows(
        streams.stream_current_item_means(spark, awkward_dir, str(tmp_path)), expected
    )


def test_jobs_with_different_models_share_output_dir(spark, awkward_dir, tmp_path):
    dirs = (awkward_dir, str(tmp_path))
    item_model = SinglePassModel(terms=["item"])
    events = with_keys(EVENTS.values())
    user_effects = [
        (
            user,
            len(rows),
            sum(row["rating"] - item_model.predict(row) for row in rows)
            / (len(rows) + 5),
        )
        for user, rows in group_rows(TRAIN + events, lambda row: row["user"]).items()
        if user in {event["user"] for event in events}
    ]
    assert_rows(streams.stream_user_effects(spark, *dirs), user_effects)
    assert streams.stream_online_model(spark, *dirs).count() == len(events)

    model = SinglePassModel()
    requests = {
        request_id: with_keys([(user, item, 0, ts)])[0]
        for request_id, user, item, ts in TABLES["score_requests"]
    }
    scores = [
        (request_id, model.predict(row), model.seen(row).count(False))
        for request_id, row in requests.items()
    ]
    strict_scores = [
        (request_id, None if n_missing else score, score, n_missing)
        for request_id, score, n_missing in scores
    ]
    assert_rows(effects.score_with_saved_model(spark, *dirs), strict_scores)
    assert_rows(streams.stream_score_requests(spark, *dirs), scores)

    errors = [
        (week, len(rows), len(rows) - len(model.known(rows)), bias, model.rmse(rows))
        for week, rows in group_rows(events, lambda row: row["week"]).items()
        if week is not None
        for bias in [fmean(row["rating"] - model.predict(row) for row in rows)]
    ]
    assert_rows(streams.stream_weekly_error(spark, *dirs), errors)
