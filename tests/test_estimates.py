"""Tests comparing approximate aggregates with exact values and models with held-out data."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from isopleth.analyses.models import (
    SECTORS,
    predict_people_affected,
    debt_risk,
    cluster_peer_groups,
)
from isopleth.plans import analyses, get_job_sql
from isopleth.plans.quality import approx_series_coverage
from isopleth.plans.sources import adaptation_index, current_disasters
from isopleth.sources.adaptation import MEMBER_PATHS
from isopleth.sources.catalog import Sources
from isopleth.sources.disasters import CLIMATE_HAZARDS
from tests.support import assert_rows_equal, at, collect_rows, read_source_rows, run_sql

SCORES_SCHEMA = "member_path string, iso3 string, y2020 double"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    continents = {
        row["iso3"]: row["continent"] for row in read_source_rows(folder, "countries")
    }
    groups = defaultdict(list)
    for row in read_source_rows(folder, "disasters"):
        *key, affected = (
            continents.get(row["iso_code"]),
            row["disaster_type"],
            row["total_affected"],
        )
        if None not in (*key, affected) and affected >= 0:
            groups[tuple(key)].append(affected)
    exact = {key: np.array(values) for key, values in groups.items()}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(analyses.approx_affected_quantiles(spark, folder))
    }
    assert actual.keys() == exact.keys()
    for key, (event_count, *quantiles) in actual.items():
        assert event_count == len(exact[key])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert value in exact[key]
            assert np.mean(exact[key] < value) <= probability + 0.002
            assert np.mean(exact[key] <= value) >= probability - 0.002


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    series = defaultdict(list)
    for row in read_source_rows(folder, "indicators"):
        if None not in (row["iso_code"], row["value"]):
            series[row["db_code"], row["indicator"]].append(
                (row["iso_code"], row["year"])
            )
    actual = {
        row[:2]: row[2:] for row in collect_rows(approx_series_coverage(spark, folder))
    }
    assert actual.keys() == series.keys()
    for key, cells in series.items():
        codes, years = zip(*cells, strict=True)
        assert actual[key][:3] == (len(cells), min(years), max(years))
        assert actual[key][3:] == pytest.approx(
            (len(set(codes)), len(set(cells))), rel=0.03
        )


def test_clustering_converges_and_beats_single_feature_binning(spark, sample_dir):
    scores = (
        run_sql(get_job_sql(adaptation_index), sample_dir)
        .to_pandas()
        .set_index("iso_code")
    )
    points = scores[list(SECTORS)].dropna().sort_values(["water", "iso_code"])
    actual = (
        analyses.adaptation_peer_groups(spark, sample_dir)
        .toPandas()
        .set_index("iso_code")
    )
    assert sorted(actual.index) == sorted(points.index)
    groups = actual.loc[points.index, "peer_group"]
    distances = actual.loc[points.index, "distance"]
    assert set(groups) == set(range(5))

    centroids = points.groupby(groups).mean().to_numpy()
    centroid_distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert distances.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(points)), groups]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == groups) >= 0.97
    bin_means = points.groupby(np.arange(len(points)) * 5 // len(points)).transform(
        "mean"
    )
    assert (distances**2).sum() <= 0.8 * ((points - bin_means) ** 2).to_numpy().sum()


def test_clustering_recovers_synthetic_clusters_and_skips_incomplete_rows(table):
    rng = Random(0)
    rows = [
        (
            MEMBER_PATHS[sector],
            f"{true_cluster}-{n}",
            (true_cluster == k) + rng.gauss(0, 0.01),
        )
        for true_cluster in range(5)
        for n in range(20)
        for k, sector in enumerate(SECTORS)
    ]
    rows += [(MEMBER_PATHS[sector], "absent", 0.5) for sector in SECTORS[1:]]
    rows += [(MEMBER_PATHS[s], "empty", None if s == "food" else 0.5) for s in SECTORS]
    pairs = {
        (code[0], group)
        for code, group, _ in collect_rows(
            cluster_peer_groups(table(SCORES_SCHEMA, rows))
        )
    }
    assert sorted(true_cluster for true_cluster, _ in pairs) == list("01234")
    assert sorted(group for _, group in pairs) == list(range(5))


@pytest.mark.parametrize(
    "levels", [[], [0.5] * 3, [0.0, 1e-7, 2e-7, 3e-7, 1.0] + [0.0] * 200]
)
def test_clustering_assigns_one_cluster_per_distinct_point_up_to_k(table, levels):
    rows = [
        (MEMBER_PATHS[s], str(n), level)
        for n, level in enumerate(levels)
        for s in SECTORS
    ]
    actual = collect_rows(cluster_peer_groups(table(SCORES_SCHEMA, rows)))
    assert len(actual) == len(levels)
    assert len({group for _, group, _ in actual}) == len(set(levels))


def test_predictions_beat_mean_baseline_on_holdout_years(spark, sample_dir):
    records = run_sql(get_job_sql(current_disasters), sample_dir).to_pandas()
    events = records[records.disaster_type.isin(CLIMATE_HAZARDS)]
    predictions = analyses.estimate_affected(spark, sample_dir).toPandas()
    assert sorted(predictions.record_id) == sorted(
        events.query("year >= 2020").record_id
    )
    assert np.isfinite(predictions.estimate).all() and (predictions.estimate >= 0).all()

    labeled = predictions.query("total_affected >= 0")
    labels = np.log1p(labeled.total_affected)
    baseline = np.log1p(
        events.query("year < 2020 and total_affected >= 0").total_affected
    ).mean()
    assert np.linalg.norm(np.log1p(labeled.estimate) - labels) <= 0.8 * np.linalg.norm(
        baseline - labels
    )


@pytest.mark.parametrize("known", [1, 40])
def test_model_learns_synthetic_relationship_from_latest_records(table, known):
    def make_flood(record_id, year, deaths, affected, updated_at="2022-01-01"):
        record = dict(
            record_id=record_id,
            updated_at=at(updated_at),
            year=year,
            disaster_type="Flood",
        )
        return record | dict(total_deaths=deaths, total_affected=affected)

    rows = [make_flood(n, 2010, n, 100 * (n + 1) - 1) for n in range(9, 9 + known)]
    rows += [
        make_flood(9, 2010, 9, 10**9, "2021-01-01"),
        make_flood(1, 2010, 5, -1),
        make_flood(2, None, 5, 1),
    ]
    rows += [make_flood(3, 2021, 9, None), make_flood(4, 2021, -1, 7)]
    predictions = predict_people_affected(
        table("disasters", rows), table("indicators", [])
    )
    (_, _, estimate_with_deaths), (_, _, estimate_without_deaths) = sorted(
        collect_rows(predictions)
    )
    assert estimate_with_deaths == pytest.approx(999, rel=0.01)
    assert 0 <= estimate_without_deaths < float("inf")


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    masked_disasters = sources.disasters.selectExpr(
        "* EXCEPT (total_affected)",
        "if(year < 2020, total_affected, NULL) AS total_affected",
    )
    predictions = [
        predict_people_affected(disasters, sources.indicators).drop("total_affected")
        for disasters in (sources.disasters, masked_disasters)
    ]
    assert_rows_equal(predictions[0], collect_rows(predictions[1]))
    untrained = predict_people_affected(sources.disasters, sources.indicators, since=0)
    assert {estimate for *_, estimate in collect_rows(untrained)} == {0.0}


def test_debt_risk_ranks_high_risk_countries_higher(spark, sample_dir):
    probabilities = defaultdict(list)
    for _, high_risk, probability in collect_rows(
        analyses.predict_debt_risk(spark, sample_dir)
    ):
        assert 0 <= probability <= 1
        probabilities[high_risk].append(probability)
    assert probabilities[None]
    assert (
        np.mean(np.subtract.outer(probabilities[True], probabilities[False]) > 0)
        >= 0.75
    )


def test_debt_risk_generalizes_synthetic_relationship_to_unrated_countries(table):
    exposure = {f"C{n}": n / 100 for n in range(100)} | {"unscored": None}
    paths = MEMBER_PATHS["vulnerability"], MEMBER_PATHS["readiness"]
    scores = table(
        SCORES_SCHEMA,
        [(path, code, x) for code, x in exposure.items() for path in paths],
    )
    countries = table(
        "countries", [dict(iso3=code, name_short=code) for code in exposure]
    )
    rating_rows = [
        dict(seq=n, c0=f" c{n}", c2="High" if n >= 50 else "Low") for n in range(1, 100)
    ]
    rating_rows += [dict(seq=100, c0="C99", c2="…"), dict(seq=101, c0=None, c2="High")]
    risks = debt_risk(scores, table("debt_grid", rating_rows), countries)
    actual = {row[0]: row[1:] for row in collect_rows(risks)}
    assert len(actual) == 100
    assert actual["C0"] == (None, pytest.approx(0, abs=0.01))
    assert actual["C99"] == (None, pytest.approx(1, abs=0.01))


@pytest.mark.parametrize("size", [2, 60])
def test_debt_risk_probability_is_independent_of_own_rating(table, size):
    rng = Random(0)
    exposure = {f"C{n}": rng.random() for n in range(size)}
    paths = MEMBER_PATHS["vulnerability"], MEMBER_PATHS["readiness"]
    rows = [
        (member, code, x + rng.random())
        for code, x in exposure.items()
        for member in paths
    ]
    scores = table(SCORES_SCHEMA, rows)
    countries = table(
        "countries", [dict(iso3=code, name_short=code) for code in exposure]
    )
    ratings = {code: "High" if x > 0.5 else "Low" for code, x in exposure.items()}

    def score_first_country(rating):
        rating_rows = [
            dict(seq=0, c0=code, c2=label)
            for code, label in (ratings | {"C0": rating}).items()
        ]
        risks = debt_risk(scores, table("debt_grid", rating_rows), countries)
        return risks.where("iso_code = 'C0'").first()

    high = score_first_country("In debt distress")
    low = score_first_country("Moderate")
    assert (high.high_risk, low.high_risk) == (True, False)
    assert high.probability == pytest.approx(low.probability, abs=1e-12)
