"""Tests for query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count_distinct, expr, lit, spark_partition_id

from blotter.operators import charts, cleaning, joins, quality
from blotter.operators.numbering import add_row_numbers
from blotter.operators.selection import (
    Selection,
    analysis_view,
    map_sample,
    select_incidents,
)
from blotter.plans.dashboard import build_summary
from blotter.plans.transform import clean_and_store
from blotter.queries.catalog import QUERIES
from blotter.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    pin,
    get_shared_folder,
    repartition_small_scan,
)
from blotter.schema import COORDINATE_FIELDS, Tables
from blotter.sources import csv_files
from blotter.sources.folders import Folder
from blotter.sources.tables import read_warehouse_tables, read_table
from blotter.sources.warehouse import Warehouse
from tests.builders import day, make_warehouse_tables
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_schemas,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_filters_are_pushed_down_to_both_scans(spark, sample_dir):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(QUERIES["filter_selection"](spark, sample_dir)),
        )
    )
    assert (
        "GreaterThanOrEqual(occur_date,2015-01-01)" in pushed_filters
        and "LessThanOrEqual(occur_date,2020-12-31)" in pushed_filters
    )
    assert (
        "EqualTo(boro,Brooklyn)" in pushed_filters
        and "EqualTo(loc_of_occur_desc,Inside)" in pushed_filters
    )


def test_chart_query_prunes_unused_columns(spark, sample_dir):
    schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)",
            get_physical_plan(QUERIES["count_by_year"](spark, sample_dir)),
        )
    )
    assert set(re.findall(r"(\w+):", schemas)) == {
        "occur_date",
        "location_id",
        "boro",
        "loc_of_occur_desc",
    }


def test_year_filter_prunes_warehouse_partitions(spark, sample_dir, tmp_path):
    unpartitioned = read_warehouse_tables(spark, sample_dir)
    selection = Selection(2015, 2016)
    partitioned = Warehouse(spark, str(tmp_path)).adopt(unpartitioned).tables()
    counts_df, expected_df = (
        charts.count_by(select_incidents(tables, selection), "year")
        for tables in (partitioned, unpartitioned)
    )
    assert re.search(
        r"PartitionFilters: .*occur_year#\d+ >= 2015.*occur_year#\d+ <= 2016",
        get_physical_plan(counts_df),
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "name",
    [
        "analysis_view",
        "kpi_cards",
        "selection_charts",
        "weekday_hour_grid",
        "borough_year_trend",
        "check_table_keys",
    ],
)
def test_queries_do_not_require_broadcast_or_cartesian_joins(
    spark, configure, sample_dir, name
):
    configure(NO_BROADCAST)
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("raw_incidents", cleaning.clean_incidents),
        ("raw_incidents", cleaning.clean_fields),
        ("raw_incidents", quality.validate_records),
        ("raw_incidents", quality.profile_fields),
        ("csv_snapshots", csv_files.file_records),
    ],
)
def test_string_operators_avoid_python_udfs_and_keep_codegen_under_jit_limit(
    spark, configure, sample_dir, table, operator
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = operator(read_table(spark, sample_dir, table))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["dedup_by_key"](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_min_by") < plan.index("hashpartitioning")


def test_cleaning_parses_dates_and_numbers_before_shuffling(
    spark, configure, awkward_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sort_schema, dedup_schema = get_shuffle_schemas(
        cleaning.clean_incidents(read_table(spark, awkward_dir, "raw_incidents"))
    )
    for column in (
        "occur_date:date",
        "precinct:double",
        *[f"{name}:double" for name in COORDINATE_FIELDS],
    ):
        assert column in dedup_schema and column in sort_schema


def test_range_partition_sampling_does_not_recompute_deduplication(spark, data_dir):
    raw_df = read_table(spark, data_dir, "raw_incidents")
    shared_folder = Folder(spark, get_shared_folder(spark))
    plans = []
    existing_paths = set(shared_folder.paths("step-*"))

    def capture_plan_and_pin(clean_df):
        plans.append(get_physical_plan(clean_df))
        return pin(clean_df)

    stored_df = clean_and_store(
        raw_df.union(raw_df), ["seq"], capture_plan_and_pin
    ).clean
    assert "rangepartitioning" in plans[0] and "hashpartitioning" not in plans[0]
    assert set(shared_folder.paths("step-*")) == existing_paths
    assert_same_rows(stored_df.toArrow(), cleaning.clean_incidents(raw_df).toArrow())


def test_summary_does_not_shuffle_coordinates(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    points = [
        {"latitude": latitude, "longitude": -73.9}
        for latitude in (40.7, None, float("nan"), 40.7)
    ]
    incidents_df, locations_df = make_warehouse_tables(
        spark, [*points, points[0] | {"location_id": None}]
    )
    summary_df = build_summary(
        Tables(
            incidents_df.union(incidents_df),
            locations_df.where("location_id IS DISTINCT FROM 4"),
        )
    )
    assert not re.search(
        "latitude|longitude", " ".join(get_shuffle_schemas(summary_df))
    )
    assert collect_sorted_rows(
        summary_df.where("panel = 'year'"), "geocoded", "incident_count"
    ) == [(False, 8), (True, 2)]


@pytest.mark.parametrize("copies", [1, joins.MAX_BROADCAST_ROWS])
def test_map_sample_broadcasts_candidates_only_within_row_limit(
    spark, configure, copies
):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    location = {
        "boro": "Queens",
        "loc_of_occur_desc": "Inside",
        "latitude": 40.7,
        "longitude": -73.9,
    }
    incidents_df, locations_df = make_warehouse_tables(
        spark, [location | {"occur_date": day("2020-01-01")}] * 500
    )
    expected = collect_sorted_rows(
        map_sample(Tables(incidents_df, locations_df), size=10)
    )
    # Duplicates of a sampled key all count as candidates, but are filtered out because they have no date or location.
    duplicates_df = spark.range(copies).select(
        lit(expected[0][0]).alias("incident_key")
    )
    with_duplicates_df = materialize(
        incidents_df.unionByName(duplicates_df, allowMissingColumns=True)
    )
    sample_df = map_sample(
        Tables(with_duplicates_df, locations_df), size=10, at_least=500
    )
    assert collect_sorted_rows(sample_df) == expected
    assert ("Broadcast" in get_physical_plan(sample_df)) == (copies == 1)
    assert (get_shuffle_schemas(sample_df) == []) == (copies == 1)


def test_aqe_splits_skewed_location_join_partition(spark, configure, sample_dir):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST
        | {"spark.sql.shuffle.partitions": "50"}
        | {f"spark.sql.adaptive.{name}": "8k" for name in size_settings}
    )
    incidents_df, locations_df = read_warehouse_tables(spark, sample_dir)
    skewed_df = incidents_df.repartition(6).withColumn(
        "location_id", expr("if(location_id % 3 = 0, 3, location_id)")
    )
    view_df = analysis_view(Tables(skewed_df, locations_df))
    assert len(view_df.collect()) == incidents_df.count()
    assert "skew=true" in get_physical_plan(view_df)


def test_skewed_group_join_keeps_partitions_balanced(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, -1, id DIV 3)")
    )
    joined_df = joins.join_skewed_groups(
        df, materialize(df.groupBy("key").count()), ["key"], "count"
    )
    assert collect_sorted_rows(
        joined_df.groupBy("count").agg(count_distinct("id"))
    ) == [(2, 60_000), (30_000, 30_000)]
    assert max_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure(NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "24"})
    df = spark.range(9000, numPartitions=4).withColumn(
        "key", expr(f"if(id % 3 = 0, {hot_key}, id)")
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_salted(df, lookup_df, "key", "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    assert max_partition_fraction(joined_df) < 0.12


def test_nullable_left_join_avoids_null_key_skew(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    df = spark.range(9000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, NULL, id)")
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.left_join_nullable(df, lookup_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    assert max_partition_fraction(joined_df) < 0.12


def test_row_numbers_are_consecutive_without_partition_skew(spark, configure):
    configure(NO_COALESCING)
    df = spark.range(9000, numPartitions=5).withColumn(
        "day", expr("if(id % 3 = 0, 50, id % 100)")
    )
    numbered_df = add_row_numbers(df, "number", "day", "id")
    assert [
        row_number
        for *_, row_number in collect_sorted_rows(numbered_df, "day", "id", "number")
    ] == list(range(1, 9001))
    assert max_partition_fraction(numbered_df) < 0.2


def test_repartitions_only_scans_with_few_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=2 * parallelism).write.parquet(
        str(tmp_path / "many")
    )
    df = spark.read.parquet(str(tmp_path / "many"))
    assert repartition_small_scan(df) is df
    assert (
        repartition_small_scan(
            spark.read.parquet(df.inputFiles()[0])
        ).rdd.getNumPartitions()
        == parallelism
    )


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}))
