"""Test shuffle volume, storage size and per-task data volume on synthetic rows."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame, collect_rows
from tillhouse import session
from tillhouse.audit.sales import orphans
from tillhouse.functions.hashing import record_hash
from tillhouse.plans import bronze, dimensions, marts, silver
from tillhouse.reports import baskets, revenue
from tillhouse.storage import table as storage


def _shuffled_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def _make_hashed_df(spark, count: int, step: int = 1) -> DataFrame:
    return spark.range(0, count, step, 4).withColumn(
        "hash_key", F.md5(F.col("id").cast("string"))
    )


def _sales(spark, count: int) -> DataFrame:
    id_exprs = ["id AS sale_id", "id % 50 AS customer_id", "id % 20 AS product_id"]
    literal_exprs = [
        "1L AS quantity",
        "2.5D AS price",
        "'2025-01-05 10:00:00' AS sale_date",
        "1L AS load_id",
    ]
    return spark.range(count, numPartitions=4).selectExpr(*id_exprs, *literal_exprs)


@pytest.mark.parametrize("partition_by", [(), ("shelf",)])
def test_large_upsert_shuffles_keys_but_not_unchanged_rows(
    spark, lake, stages_of, monkeypatch, partition_by
):
    def make_df(step: int, version: str) -> DataFrame:
        notes = F.concat(
            *[
                F.sha2(F.concat("hash_key", F.lit(version * repeats)), 512)
                for repeats in (1, 2)
            ]
        )
        shelf = F.concat(F.lit("a b/%"), F.col("id") % 2)
        key = F.when(
            F.col("id") < 9, F.repeat(F.lit("k"), F.col("id").cast("int") * 4)
        ).otherwise(F.col("hash_key"))
        return _make_hashed_df(spark, 20_000, step).withColumns(
            {"notes": notes, "shelf": shelf, "hash_key": key}
        )

    monkeypatch.setattr(storage, "BROADCAST_BYTES", 0)
    table = lake.table("gold", "notes", partition_by)
    table.append(make_df(1, "old"))
    stages = stages_of(lambda: table.upsert(make_df(4, "new"), ["hash_key"]))
    assert collect_rows(table.read()) == collect_rows(
        make_df(1, "old").filter("id % 4 > 0").union(make_df(4, "new"))
    )
    assert _shuffled_bytes(stages) < 60 * 20_000


def test_large_replayed_batch_is_deduplicated_in_one_join(spark, lake, stages_of):
    bronze.load(lake, "sales", _sales(spark, 120_000))
    stages = stages_of(lambda: bronze.load(lake, "sales", _sales(spark, 120_010)))
    assert (
        lake.bronze("sales").read().count()
        == bronze.sightings(lake, "sales").read().count()
        == 120_010
    )
    assert sum(stage.inputBytes() for stage in stages) < 60 * 120_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.1 * 120_000


def test_sale_with_negative_zero_price_is_deduplicated_across_loads(spark, lake):
    batches = [
        frame(spark, "sale_records", (1, 1, 1, 1, -0.0, None, load_id))
        for load_id in (1, 2, 2)
    ]
    assert [bronze.load(lake, "sales", batch_df) for batch_df in batches] == [1, 0, 0]


def test_frequent_itemsets_avoids_candidate_explosion_for_popular_item(
    spark, stages_of
):
    purchases_df = spark.range(2000).selectExpr(
        "id AS customer_id", "0 AS sale_day", "explode(array(0, id % 1000 + 1)) item"
    )
    actual = []
    stages = stages_of(
        lambda: actual.extend(
            collect_rows(baskets.frequent_itemsets(purchases_df, min_baskets=2))
        )
    )
    assert actual == sorted((f"0,{item}", 2, 2) for item in range(1, 1001))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 20_000


def test_hash_is_stored_once_and_row_ids_round_trip(spark, lake):
    standard_df = _make_hashed_df(spark, 20_000).select(
        "hash_key", F.concat(F.lit("sales:"), "hash_key").alias("row_id")
    )
    edge_cases = [
        ("a", "b"),
        ("é", "üé"),
        ("a", "a"),
        ("", "x"),
        (None, "x"),
        ("a", None),
        (None, None),
    ]
    df = standard_df.union(frame(spark, "hash_key string, row_id string", *edge_cases))
    table = lake.bronze("sales")
    table.append(df)
    assert collect_rows(table.read()) == collect_rows(df)
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 25 * 20_000
    )


def test_lineage_lookup_does_not_shuffle_hex_strings(spark, lake, stages_of):
    bronze.load(lake, "sales", _sales(spark, 20_000))
    records_df = lake.bronze("sales").read().select("hash_key", "row_id")
    actual = []
    lineage_df = bronze.with_lineage(lake, "sales", records_df)
    stages = stages_of(
        lambda: actual.extend(collect_rows(lineage_df, "hash_key", "row_id", "copies"))
    )
    assert actual == collect_rows(records_df.withColumn("copies", F.lit(1)))
    assert _shuffled_bytes(stages) < 60 * 20_000


def test_lineage_adds_about_16_bytes_per_row_to_each_mart_join(spark, lake, stages_of):
    def make_dimension(key: str, columns: tuple[str, ...]) -> DataFrame:
        return spark.range(50).select(
            *[
                (F.col("id") if name == key else F.lit("x")).alias(name)
                for name in columns
            ]
        )

    bronze.load(lake, "sales", _sales(spark, 20_000))
    sales_df = lake.bronze("sales").read()
    dimension_dfs = make_dimension(
        "customer_id", marts.CUSTOMER_COLUMNS
    ), make_dimension("product_id", marts.PRODUCT_COLUMNS)
    lineage_df, baseline_df = (
        marts.sales_mart(df, *dimension_dfs)
        for df in (sales_df, sales_df.drop("hash_key", "row_id"))
    )
    overhead_bytes = _shuffled_bytes(stages_of(lineage_df.toArrow)) - _shuffled_bytes(
        stages_of(baseline_df.toArrow)
    )
    assert collect_rows(lineage_df, "sale_id", "hash_key", "row_id") == collect_rows(
        sales_df, "sale_id", "hash_key", "row_id"
    )
    assert overhead_bytes < 2 * 24 * 20_000


def test_orphan_check_shuffles_only_orphan_rows(spark, stages_of):
    dimension_dfs = (
        spark.range(49).toDF("customer_id"),
        spark.range(20).toDF("product_id"),
    )
    actual = []
    columns = ["sale_id", "customer_state", "product_state"]
    stages = stages_of(
        lambda: actual.extend(
            collect_rows(orphans(_sales(spark, 20_000), *dimension_dfs), *columns)
        )
    )
    assert actual == [(sale_id, "unknown", "ok") for sale_id in range(49, 20_000, 50)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2000


def test_rollup_parallelism_scales_with_mart_size(
    spark, tmp_path, stages_of, many_partitions
):
    padding = F.concat(
        *[F.sha2(F.concat("hash_key", F.lit(salt)), 512) for salt in "abcdefgh"]
    ).alias("padding")
    columns = [
        "'c' category",
        "'s' sub_category",
        "'b' brand",
        "id % 70 customer_id",
        "2L quantity",
        "0.5D amount",
    ]
    _make_hashed_df(spark, 30_000).select(*map(F.expr, columns), padding).write.parquet(
        str(tmp_path / "a [mart]")
    )
    mart_df = spark.read.parquet(str(tmp_path / "a *"))
    actual = []
    stages = stages_of(
        lambda: actual.extend(
            collect_rows(
                revenue.rollup(mart_df), "group_level", "buyers", "units", "revenue"
            )
        )
    )
    assert actual == [(level, 70, 60_000, 15_000.0) for level in range(4)]
    num_reducers = max(
        stage.numTasks() for stage in stages if stage.shuffleReadRecords()
    )
    assert num_reducers > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_delete_rewrites_remaining_rows_without_sorting(spark, lake, stages_of):
    mart = lake.gold("sales")
    mart.append(_sales(spark, 20_000))
    stages = stages_of(lambda: mart.delete(spark.range(1).toDF("sale_id"), ["sale_id"]))
    assert collect_rows(mart.read()) == collect_rows(
        _sales(spark, 20_000).filter("sale_id > 0")
    )
    assert (
        max(stage.peakExecutionMemory() for stage in stages if stage.outputRecords())
        < 2 << 20
    )


def test_merge_parallelism_scales_with_batch_size(
    spark, lake, tmp_path, stages_of, monkeypatch, many_partitions
):
    def measure_peak_rows_per_task(count: int) -> float:
        input_dir = str(tmp_path / str(count))
        _make_hashed_df(spark, count).toDF("sale_id", "note").withColumn(
            "load_id", F.lit(1)
        ).write.parquet(input_dir)
        stages = stages_of(
            lambda: bronze.load(lake, f"sales_{count}", spark.read.parquet(input_dir))
        )
        assert lake.bronze(f"sales_{count}").read().count() == count
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    monkeypatch.setattr(session, "_TASK_BYTES", 32 << 10, raising=False)
    original_partitions = session.shuffle_partitions(spark)
    assert measure_peak_rows_per_task(30_000) < 1.3 * measure_peak_rows_per_task(10_000)
    assert session.shuffle_partitions(spark) == original_partitions


def test_dimension_update_selects_latest_records_without_shuffling_hex_strings(
    spark, lake, stages_of
):
    source_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id record_no", "1L load_id", "id % 19000 product_id"
    )
    bronze.load(
        lake,
        "products",
        source_df.withColumn("model_year", F.floor(F.col("record_no") / 19_000)),
    )
    silver.update_table(lake, "products")
    stages = stages_of(lambda: dimensions.update_dimension(lake, "products", 1))
    latest_df = (
        lake.silver("products").read().filter("model_year = 1 OR product_id >= 1000")
    )
    assert collect_rows(dimensions.read(lake, "products")) == collect_rows(latest_df)
    assert _shuffled_bytes(stages) < 140 * 20_000


def test_mart_joins_skip_recomputable_hashes_and_preserve_others(
    spark, lake, stages_of
):
    def make_dimension(key: str, columns: tuple[str, ...]) -> DataFrame:
        return spark.range(50).select(
            *[
                (F.col("id") if name == key else F.lit("x")).alias(name)
                for name in columns
            ]
        )

    bronze.load(lake, "sales", _sales(spark, 20_000))
    modified_hash = F.expr(
        "CASE sale_id WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN md5('as text') ELSE hash_key END"
    )
    sales_df = lake.bronze("sales").read().withColumn("hash_key", modified_hash)
    dimension_dfs = make_dimension(
        "customer_id", marts.CUSTOMER_COLUMNS
    ), make_dimension("product_id", marts.PRODUCT_COLUMNS)
    lineage_df, baseline_df = (
        marts.sales_mart(df, *dimension_dfs)
        for df in (sales_df, sales_df.drop("hash_key", "row_id"))
    )
    overhead_bytes = _shuffled_bytes(stages_of(lineage_df.toArrow)) - _shuffled_bytes(
        stages_of(baseline_df.toArrow)
    )
    assert collect_rows(lineage_df, "sale_id", "hash_key", "row_id") == collect_rows(
        sales_df, "sale_id", "hash_key", "row_id"
    )
    assert overhead_bytes < 2 * 4 * 20_000


def test_initial_load_shuffles_once_and_counts_duplicates(spark, lake, stages_of):
    stages = stages_of(
        lambda: bronze.load(
            lake, "sales", _sales(spark, 20_000).union(_sales(spark, 3))
        )
    )
    lineage_df = bronze.with_lineage(lake, "sales", lake.bronze("sales").read())
    assert collect_rows(lineage_df, "sale_id", "copies") == [
        (sale_id, 1 + (sale_id < 3)) for sale_id in range(20_000)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * 20_000


def test_later_batch_of_same_load_merges_without_shuffling_hashes(
    spark, lake, stages_of, monkeypatch
):
    monkeypatch.setattr(storage, "BROADCAST_KEYS", 0)
    zero_price_df = frame(
        spark,
        "sale_records",
        (None, 1, 1, 1, -0.0, None, 1),
        (None, 1, 1, 1, -0.0, None, 2),
    )
    bronze.load(
        lake, "sales", _sales(spark, 100).union(zero_price_df.filter("load_id = 1"))
    )
    batch_df = _sales(spark, 20_000).union(zero_price_df)
    stages = stages_of(lambda: bronze.load(lake, "sales", batch_df))
    stored_df = lake.bronze("sales").read()
    assert collect_rows(stored_df) == collect_rows(
        bronze.build_raw_records("sales", batch_df), *stored_df.columns
    )
    assert bronze.sightings(lake, "sales").read().count() == 20_002
    assert max(stage.shuffleWriteBytes() for stage in stages) < 26 * 20_000


def test_distinguishes_records_with_32_bit_hash_collision(spark, lake, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_KEYS", 0)
    records_df = spark.range(300_000).withColumn("hash_key", record_hash(["id"]))
    table = lake.bronze("sales")
    buckets_df = records_df.groupBy(F.hash(F.unhex("hash_key"))).agg(
        F.min("id").alias("one"), F.max("id").alias("other")
    )
    existing_id, colliding_id = collect_rows(
        buckets_df.filter("one < other"), "one", "other"
    )[0]
    table.append(records_df.filter(F.col("id") == existing_id))
    missing_df = table.lacking(
        records_df.filter(F.col("id").isin(existing_id, colliding_id)),
        ["hash_key"],
        hashed=["id"],
    )
    assert collect_rows(missing_df, "id") == [(colliding_id,)]
