"""Compare every plan whose full result can be expressed in SQL against its reference query."""

import pytest

from tests.support.results import assert_matches_sql
from weirflow.plans import (
    audits,
    categories,
    customers,
    enrichment,
    houses,
    ingest,
    orders,
    topics,
    water,
    windowed,
)
from weirflow.plans.workspace import MESSAGES_PER_TASK, OrderReplay
from weirflow.sources.replay import TopicReplay
from weirflow.streaming.progress import is_batch

REFERENCE_SQL = {
    ingest.pair_csv_stream_ingest: ingest.PAIRS_SQL,
    ingest.tick_jubilee_stream: ingest.JUBILEE_TICKS_SQL,
    ingest.house_csv_typed_stream: ingest.TYPED_HOUSES_SQL,
    ingest.scoring_field_defects: ingest.FIELD_DEFECTS_SQL,
    ingest.csv_schema_inference: ingest.INFERRED_SCHEMAS_SQL,
    categories.category_daily_backfill: categories.DAILY_LOAD_SUMMARY_SQL,
    categories.category_translation_upsert: categories.LATEST_TRANSLATIONS_SQL,
    topics.topic_dump_from_beginning: topics.TOPIC_DUMP_SQL,
    topics.topic_partition_offsets: topics.PARTITION_OFFSETS_SQL,
    topics.topic_message_count: topics.TOPIC_SIZES_SQL,
    topics.topic_offset_gaps: topics.OFFSET_GAPS_SQL,
    topics.topic_retention_preview: topics.RETENTION_EFFECT_SQL,
    topics.topic_busiest_orders: topics.BUSIEST_ORDERS_SQL,
    topics.late_message_audit: topics.LATE_MESSAGES_SQL,
    topics.watermark_delay_tradeoff: topics.LATE_COUNTS_SQL,
    orders.orders_archive_stream: orders.ARCHIVED_ORDERS_SQL,
    orders.orders_republish_json: orders.ORDERS_AS_JSON_SQL,
    orders.orders_republish_row_text: orders.ORDERS_AS_ROW_TEXT_SQL,
    orders.orders_route_by_status: orders.ROUTED_STATUSES_SQL,
    orders.orders_route_counts: orders.ROUTE_COUNTS_SQL,
    orders.orders_validate_and_quarantine: orders.QUARANTINE_SQL,
    orders.orders_drop_resent: orders.STATUS_CHANGES_SQL,
    orders.order_latest_state_upsert: orders.LATEST_STATES_SQL,
    orders.orders_fan_out_sinks: orders.FAN_OUT_COUNTS_SQL,
    enrichment.orders_with_customer_names: enrichment.ENRICHED_ORDERS_SQL,
    enrichment.customer_by_order_upsert_stream: enrichment.CUSTOMER_BY_ORDER_SQL,
    enrichment.orders_join_archive: enrichment.ARCHIVED_STATUSES_SQL,
    enrichment.orders_join_item_stream: enrichment.ITEM_MATCHES_SQL,
    enrichment.orders_left_join_item_stream: enrichment.ITEM_MATCHES_AND_MISSES_SQL,
    audits.orders_unknown_customers: audits.UNKNOWN_CUSTOMERS_SQL,
    audits.customer_delivery_totals: audits.DELIVERY_TOTALS_SQL,
    audits.archive_status_reconciliation: audits.STATUS_RECONCILIATION_SQL,
    audits.archive_remove_replays: audits.DEDUPLICATED_ARCHIVE_SQL,
    customers.customer_lookup_by_id: customers.CUSTOMER_BY_ID_SQL,
    customers.customer_lookup_by_name: customers.CUSTOMERS_BY_NAME_SQL,
    customers.customer_id_range_scan: customers.CUSTOMERS_IN_RANGE_SQL,
    customers.customer_id_list_lookup: customers.CUSTOMERS_IN_LIST_SQL,
    customers.user_id_lookups: customers.USER_LOOKUPS_SQL,
    customers.customer_names_preview: customers.CUSTOMER_PREVIEW_SQL,
    customers.customer_names_upsert: customers.UPSERTED_NAMES_SQL,
    customers.customer_lookup_after_writes: customers.UPSERTED_IN_LIST_SQL,
    customers.customer_names_overwrite: customers.LATEST_NAME_WRITES_SQL,
    customers.customer_single_row_write: customers.NAMES_WITH_ONE_WRITE_SQL,
    windowed.orders_tumbling_windows: windowed.TUMBLING_LABELS_SQL,
    windowed.orders_sliding_windows: windowed.SLIDING_LABELS_SQL,
    windowed.status_dedup_by_receive_time: windowed.DEDUP_BY_TIMESTAMP_SQL,
    windowed.status_dedup_sliding_by_receive_time: windowed.SLIDING_DEDUP_BY_TIMESTAMP_SQL,
    windowed.status_dedup_tumbling: windowed.TUMBLING_STATUSES_SQL,
    windowed.status_dedup_sliding: windowed.SLIDING_STATUSES_SQL,
    windowed.minute_counts_update: windowed.MINUTE_COUNTS_SQL,
    windowed.minute_counts_complete: windowed.MINUTE_COUNTS_SQL,
    windowed.sliding_counts_update: windowed.SLIDING_COUNTS_SQL,
    windowed.minute_counts_append: windowed.CLOSED_MINUTE_COUNTS_SQL,
    windowed.event_time_counts_drop_late: windowed.ON_TIME_COUNTS_SQL,
    windowed.event_time_counts_change_log: windowed.COUNT_REVISIONS_SQL,
    windowed.status_counts_resume_after_stop: windowed.STATUS_COUNTS_SQL,
    houses.house_numeric_features: houses.NUMERIC_FEATURES_SQL,
    houses.house_mixed_features: houses.MIXED_FEATURES_SQL,
    houses.house_category_index: houses.CATEGORY_INDEX_SQL,
    houses.house_price_baseline_rmse: houses.BASELINE_ERRORS_SQL,
    houses.house_unseen_categories: houses.UNSEEN_CATEGORIES_SQL,
    water.water_fill_constants: water.FILLED_WITH_CONSTANTS_SQL,
    water.water_fill_medians: water.FILLED_WITH_MEDIANS_SQL,
    water.water_scaled_features: water.SCALED_FEATURES_SQL,
    water.water_measurement_auc: water.MEASUREMENT_AUC_SQL,
    water.water_measurement_drift: water.MEASUREMENT_DRIFT_SQL,
}

STATEFUL_REPLAY_PLANS = [
    windowed.status_dedup_by_receive_time,
    windowed.status_dedup_sliding_by_receive_time,
    windowed.status_dedup_tumbling,
    windowed.status_dedup_sliding,
    windowed.minute_counts_update,
    windowed.minute_counts_append,
    windowed.sliding_counts_update,
    windowed.status_counts_resume_after_stop,
    enrichment.orders_join_item_stream,
    enrichment.orders_left_join_item_stream,
]

CALENDAR_DAY_PLANS = [
    ingest.house_csv_typed_stream,
    categories.category_daily_backfill,
    categories.category_translation_upsert,
    windowed.event_time_counts_change_log,
]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("plan", REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, data_dir), data_dir, REFERENCE_SQL[plan])


@pytest.mark.parametrize("plan", STATEFUL_REPLAY_PLANS)
def test_result_is_independent_of_micro_batch_size(spark, setting, odd_tables, plan):
    default_replay = OrderReplay(spark, odd_tables)
    setting("spark.sql.shuffle.partitions", default_replay.tasks)
    setting(
        MESSAGES_PER_TASK,
        max(1, default_replay.message_count // (4 * default_replay.tasks)),
    )
    assert OrderReplay(spark, odd_tables).batch_count > default_replay.batch_count
    assert_matches_sql(plan(spark, odd_tables), odd_tables, REFERENCE_SQL[plan])


@pytest.mark.parametrize(
    "plan", [windowed.minute_counts_update, enrichment.orders_left_join_item_stream]
)
def test_small_topic_replay_uses_multiple_micro_batches_and_rocksdb(
    spark, monkeypatch, sample_tables, plan
):
    queries, original_feed = [], TopicReplay.feed
    monkeypatch.setattr(
        TopicReplay,
        "feed",
        lambda self, query, input_batches: queries.append(query)
        or original_feed(self, query, input_batches),
    )
    plan(spark, sample_tables)
    states = [
        progress.stateOperators[0]
        for progress in queries[0].recentProgress
        if progress.numInputRows
    ]
    assert len(states) >= 3
    assert all(
        state.numRowsTotal and "rocksdbGetCount" in state.customMetrics
        for state in states
    )


@pytest.mark.parametrize(
    "plan", [windowed.status_dedup_tumbling, enrichment.orders_join_item_stream]
)
def test_replay_evicts_state_in_data_batches_when_output_does_not_wait_for_watermark(
    spark, monkeypatch, sample_tables, plan
):
    queries, original_feed = [], TopicReplay.feed
    monkeypatch.setattr(
        TopicReplay,
        "feed",
        lambda self, query, input_batches: queries.append(query)
        or original_feed(self, query, input_batches),
    )
    assert_matches_sql(plan(spark, sample_tables), sample_tables, REFERENCE_SQL[plan])
    batches = list(filter(is_batch, queries[0].recentProgress))
    assert all(batch.numInputRows for batch in batches)
    final_state = batches[-1].stateOperators[0]
    assert final_state.numRowsRemoved > 0
    assert final_state.numStateStoreInstances == final_state.numShufflePartitions


@pytest.mark.parametrize("plan", CALENDAR_DAY_PLANS)
def test_result_is_independent_of_session_time_zone_and_ansi_mode(
    spark, setting, odd_tables, plan
):
    setting("spark.sql.session.timeZone", "America/St_Johns")
    setting("spark.sql.ansi.enabled", False)
    assert_matches_sql(plan(spark, odd_tables), odd_tables, REFERENCE_SQL[plan])
