"""Tests for the query plan properties needed to scale to large and skewed tables."""

import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from isopleth.deliveries.readers import read_kind
from isopleth.operators.enrich import per_capita
from isopleth.operators.fuzzy import find_fuzzy_matches
from isopleth.operators.ranking import sort_missing_last
from isopleth.plans import analyses, deliveries, lookups, quality, reshaping, sources
from isopleth.reports import charts
from isopleth.session import side_by_side
from isopleth.sources.catalog import Sources
from isopleth.sources.geometries import attach_shapes
from isopleth.streaming.sinks import run
from tests.support import assert_rows_equal, collect_rows, settings

# Simulate large tables: disable auto-broadcast and lower the skew threshold to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan(spark, capsys):
    """Return a helper that executes a query and returns its final physical plan."""

    def get_final_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return get_final_plan


def test_per_capita_join_splits_skewed_partition(spark, plan):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'C0', concat('C', id % 2000)) AS iso_code",
        "xxhash64(id) AS damage",
    )
    indicators_df = spark.range(2000).selectExpr(
        "id AS seq",
        "2 AS db_code",
        "'SP.POP.TOTL' AS indicator",
        "concat('C', id) AS iso_code",
        "2020 AS year",
        "1e6 AS value",
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "SortMergeJoin(skew=true)" in plan(
            per_capita(facts_df, indicators_df, "damage")
        )


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS record_id"
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        partition_ids = (
            sort_missing_last(df, "record_id").select(spark_partition_id()).collect()
        )
    assert max(Counter(partition_ids).values()) < 6_000


def test_climate_events_scans_disasters_once_with_pushdown_and_pruning(
    spark, sample_dir, plan
):
    tables = Sources(spark, sample_dir)
    plan_text = plan(
        charts.climate_events(tables.disasters, tables.indicators, tables.countries)
    )
    [scan] = [line for line in plan_text.splitlines() if "disasters.parquet" in line]
    assert "GreaterThanOrEqual(year,2020)" in scan and "In(disaster_type" in scan
    assert (
        "struct<year:int,disaster_type:string,iso_code:string,total_affected:bigint>"
        in scan
    )


def test_latest_gdp_prunes_unused_year_columns(spark, sample_dir, plan):
    read_schema = re.search(
        "ReadSchema: (.*)", plan(sources.latest_gdp(spark, sample_dir))
    )[1]
    assert re.findall("y([0-9]{4})", read_schema) == [
        "2018",
        "2019",
        "2020",
        "2021",
        "2022",
    ]


def test_top_k_applies_window_group_limit_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 20, Partial" in plan(
        analyses.worst_disasters_top_k(spark, sample_dir)
    )


@pytest.mark.parametrize("kind", ["outlook_tsv", "panel_csv"])
def test_rows_and_rejections_do_not_rescan_source_files(spark, sample_dir, kind):
    result = read_kind(Sources(spark, sample_dir).source_files, kind)
    assert "source_files" not in str(
        result.rows.inputFiles() + result.rejected.inputFiles()
    )


def test_geometries_are_scanned_once_and_joined_last(spark, sample_dir, plan):
    tables = Sources(spark, sample_dir)
    with settings(spark, LARGE_DATA_CONF):
        plan_text = plan(
            charts.forest_cover(tables.geometries, tables.indicators, tables.countries)
        )
    assert plan_text.count("geom:string") == 1
    assert re.search(r"Join\S* \[(\w+)", plan_text)[1] == "_shape"


def test_attach_shapes_returns_same_rows_in_grouped_and_ungrouped_modes(
    spark, awkward_dir
):
    tables = Sources(spark, awkward_dir)
    facts_df = tables.disasters.select("iso_code", "record_id")
    grouped_df = attach_shapes(facts_df, tables.geometries, grouped=True)
    assert_rows_equal(
        attach_shapes(facts_df, tables.geometries), collect_rows(grouped_df)
    )


def test_access_income_fit_reuses_materialized_points(spark, sample_dir, plan):
    assert sample_dir not in plan(analyses.access_income_fit(spark, sample_dir))


def test_iso_code_not_null_filter_is_pushed_down(spark, sample_dir, plan):
    plan_text = plan(lookups.filter_countries(spark, sample_dir))
    assert re.search(
        r"disasters.parquet.*PushedFilters: .*IsNotNull\(iso_code\)", plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        analyses.cumulative_emissions,
        analyses.damage_share_of_gdp,
        analyses.index_rank_history,
        deliveries.temperature_decades,
        lookups.enrich_disasters,
        lookups.resolve_country_names,
        quality.source_coverage,
        reshaping.ordinal_rank,
    ],
)
def test_plan_has_no_single_node_bottlenecks(spark, awkward_dir, plan, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_text = plan(job(spark, awkward_dir).repartition(2))
    assert "FileScan" in plan_text
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan_text)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_fuzzy_join_broadcasts_signatures_only_within_size_limit(
    table, plan, limit, join
):
    input_dfs = table("text string", [("kenia",)]), table("target string", [("kenya",)])
    assert set(
        re.findall(r"\w+Join|Cartesian", plan(find_fuzzy_matches(*input_dfs, limit)))
    ) == {join}


def test_aqe_is_enabled_in_micro_batches(spark, awkward_dir, tmp_path):
    aqe_settings = []
    stream_df = Sources(spark, awkward_dir).stream("disasters")

    def record_aqe_setting(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run(stream_df.writeStream.foreachBatch(record_aqe_setting), str(tmp_path))
    assert aqe_settings == ["true"]


def test_failure_cancels_concurrent_jobs(spark):
    long_running_df = spark.range(10**15, numPartitions=2).agg(F.max(xxhash64("id")))
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        with side_by_side(
            spark, {"bad": lambda: 1 / 0, "long": long_running_df.collect}
        ) as futures:
            futures["bad"].result()
    assert "cancelled" in str(futures["long"].exception())
    assert time.monotonic() - start_time < 60
