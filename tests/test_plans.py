"""Physical plans: pushed-down scans, partial limits, one shuffle per scan input."""

from __future__ import annotations

import os

from logweave.plans import bank, colors, purchases, statements, topics, words


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offset_range_scan_pushes_filters_and_limits_early(spark, data_dir):
    plan = initial_plan(topics.offset_range_scan(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(offset), EqualTo(partition,0), GreaterThanOrEqual(offset,3)]" in plan
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_latest_per_key_limits_before_the_shuffle(spark, data_dir):
    plan = initial_plan(purchases.latest_by_key(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_block_scan_reads_its_input_once(spark, data_dir):
    plan = executed_plan(bank.bank_balance_changelog(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReusedExchange" in plan
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint>" in plan


def test_unusual_transactions_are_decoded_once(spark, data_dir):
    plan = executed_plan(statements.unusual_transactions(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.split("Initial Plan")[0].count("FileScan parquet") == 1


def test_batch_jobs_stay_in_the_jvm(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for job in (bank.balance_by_key, bank.bank_balance_changelog, words.word_count,
                colors.favourite_color_changelog, purchases.enrich_purchases_asof_left):
        plan = initial_plan(job(spark, src))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (job.__name__, python_node)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_word_count_prunes_columns(spark, data_dir):
    from logweave.sources.topics import distinct_records, read_topic

    records = read_topic(spark, os.path.join(data_dir, "sf0.001"), words.TOPIC)
    plan = initial_plan(words.count_words(distinct_records(records, "value")))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan
