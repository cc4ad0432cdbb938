"""Catalogue of the jobs by name, for the command line and for scheduling.

Every job is a function ``(spark, folder) -> DataFrame`` over the tables in ``folder``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eddyline.plans import actions, feeds, loops, orders, racks, streams, words

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "feed_union_all": feeds.feed_union_all,
    "first_order_per_user": orders.first_order_per_user,
    "first_orders": orders.first_orders,
    "grade_salary_band_pairs": feeds.grade_salary_band_pairs,
    "grade_salary_window_cogroup": feeds.grade_salary_window_cogroup,
    "grade_salary_window_join": feeds.grade_salary_window_join,
    "keyed_batched_delivery": streams.keyed_batched_delivery,
    "keyed_pair_average": streams.keyed_pair_average,
    "keyed_pending_state_snapshot": streams.keyed_pending_state_snapshot,
    "keyed_running_total_resumed": streams.keyed_running_total_resumed,
    "keyed_threshold_filter": streams.keyed_threshold_filter_stream,
    "latest_grade_upsert": streams.latest_grade_upsert,
    "login_burst_pattern": actions.login_burst_pattern,
    "login_repeat_pattern": actions.login_repeat_pattern,
    "loop_pair_arithmetic": loops.loop_pair_arithmetic,
    "loop_pair_fib_steps": loops.loop_pair_fib_steps,
    "loop_pair_fib_until": loops.loop_pair_fib_until,
    "order_amount_over_limit": orders.order_amount_over_limit,
    "order_cumulative_totals": orders.order_cumulative_totals,
    "order_daily_totals": orders.order_daily_totals,
    "order_dynamic_sessions": orders.order_dynamic_sessions,
    "order_projection": orders.order_projection,
    "order_rebalance": orders.order_rebalance,
    "order_recent_rows_totals": orders.order_recent_rows_totals,
    "order_retract_changelog": orders.order_retract_changelog,
    "order_rows_insert_into_sink": streams.order_rows_insert_into_sink,
    "order_session_totals": orders.order_session_totals,
    "order_slide_totals": orders.order_slide_totals,
    "order_stream_sql_view": streams.order_stream_sql_view,
    "order_tumble_totals": orders.order_tumble_totals,
    "order_user_totals": orders.order_user_totals,
    "order_window_distinct": orders.order_window_distinct,
    "product_text_columns": orders.product_text_columns,
    "rack_alert_latency": racks.rack_alert_latency,
    "rack_alert_stream_resumed": streams.rack_alert_stream_resumed,
    "rack_arrival_stamp": racks.rack_arrival_stamp,
    "rack_daily_alert_report": racks.rack_daily_alert_report,
    "rack_heat_alerts": racks.rack_heat_alerts,
    "rack_heat_warnings": racks.rack_heat_warnings,
    "rack_heat_warnings_event_time": racks.rack_heat_warnings_event_time,
    "rack_hot_filter": racks.rack_hot_filter,
    "rack_rows_observed": racks.rack_rows_observed,
    "rack_watermark_window_counts": racks.rack_watermark_window_counts,
    "rack_window_max_labelled": racks.rack_window_max_labelled,
    "rack_window_summary": racks.rack_window_summary,
    "salary_band_split": feeds.salary_band_split,
    "topic_message_relay": streams.topic_message_relay_stream,
    "topic_tail_from_latest": words.topic_tail_from_latest,
    "topic_word_minute_totals": streams.topic_word_minute_totals_stream,
    "topic_word_running_total": streams.topic_word_running_total_stream,
    "user_action_group_summary": actions.user_action_group_summary,
    "user_action_sessions": actions.user_action_sessions,
    "user_daily_conversion": actions.user_daily_conversion,
    "windowed_stream_word_count": streams.windowed_stream_word_count,
    "word_frequency_totals": words.word_frequency_totals,
    "word_message_decode": words.word_message_decode,
    "word_stream_connect": words.word_stream_connect,
    "word_window_min_frequency": words.word_window_min_frequency,
    "word_window_sum_mean": words.word_window_sum_mean,
}
