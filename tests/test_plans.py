"""Every job against its reference SQL on DuckDB, plus checks on the physical plans."""

from __future__ import annotations

import re

import pytest

from linework.operators import ordering
from linework.plans import activity, cli, id_joins, keyed_tokens, pairs, trades, traffic, words
from oracle import assert_same_rows, physical_plan

JOBS = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_tab, words.WORD_COUNT_TAB_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_count_needle, words.WORD_COUNT_SQL),
    (words.word_count_line_batches, words.WORD_COUNT_SQL),
    (cli.word_count_cli, words.WORD_COUNT_SQL),
    (words.token_explode, words.TOKEN_EXPLODE_SQL),
    (words.needle_line_count, words.NEEDLE_LINE_COUNT_SQL),
    (words.line_batches, words.LINE_BATCHES_SQL),
    (keyed_tokens.key_value_split, keyed_tokens.KEY_VALUE_SPLIT_SQL),
    (keyed_tokens.key_value_unpivot, keyed_tokens.KEY_VALUE_UNPIVOT_SQL),
    (keyed_tokens.comma_token_count, keyed_tokens.COMMA_TOKEN_COUNT_SQL),
    (keyed_tokens.token_sources_union, keyed_tokens.TOKEN_SOURCES_UNION_SQL),
    (keyed_tokens.token_count_two_sources, keyed_tokens.TOKEN_COUNT_TWO_SOURCES_SQL),
    (keyed_tokens.csv_short_lines, keyed_tokens.CSV_SHORT_LINES_SQL),
    (keyed_tokens.fourth_field_token_count, keyed_tokens.FOURTH_FIELD_TOKEN_COUNT_SQL),
    (keyed_tokens.fourth_field_initial_count, keyed_tokens.FOURTH_FIELD_INITIAL_COUNT_SQL),
    (traffic.traffic_records, traffic.TRAFFIC_RECORDS_SQL),
    (traffic.traffic_invalid_lines, traffic.TRAFFIC_INVALID_LINES_SQL),
    (traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    (traffic.traffic_totals_routed, traffic.TRAFFIC_TOTALS_ROUTED_SQL),
    (pairs.group_min_second, pairs.GROUP_MIN_SECOND_SQL),
    (pairs.group_min_first, pairs.GROUP_MIN_FIRST_SQL),
    (pairs.sort_pairs_distinct, pairs.SORT_PAIRS_DISTINCT_SQL),
    (pairs.sort_triples_distinct_desc, pairs.SORT_TRIPLES_DISTINCT_DESC_SQL),
    (pairs.pairs_secondary_sort, pairs.PAIRS_SECONDARY_SORT_SQL),
    (activity.subscriber_sessions, activity.SUBSCRIBER_SESSIONS_SQL),
    (activity.host_peak_sessions, activity.HOST_PEAK_SESSIONS_SQL),
    (activity.host_traffic_ranking, activity.HOST_TRAFFIC_RANKING_SQL),
    (words.text_search_index, words.TEXT_SEARCH_INDEX_SQL),
    (words.token_spelling_suggestions, words.TOKEN_SPELLING_SUGGESTIONS_SQL),
    (pairs.pair_connected_groups, pairs.PAIR_CONNECTED_GROUPS_SQL),
    (pairs.pair_invalid_lines, pairs.PAIR_INVALID_LINES_SQL),
    (id_joins.join_lines_tagged, id_joins.JOIN_LINES_TAGGED_SQL),
    (id_joins.two_file_join, id_joins.TWO_FILE_JOIN_SQL),
    (id_joins.two_file_join_matched, id_joins.TWO_FILE_JOIN_MATCHED_SQL),
    (id_joins.join_invalid_lines, id_joins.JOIN_INVALID_LINES_SQL),
    (trades.trade_records, trades.TRADE_RECORDS_SQL),
    (trades.trade_totals, trades.TRADE_TOTALS_SQL),
    (trades.trade_invalid_lines, trades.TRADE_INVALID_LINES_SQL),
    (traffic.traffic_totals_by_day, traffic.TRAFFIC_TOTALS_BY_DAY_SQL),
    (traffic.traffic_peak_day, traffic.TRAFFIC_PEAK_DAY_SQL),
    (trades.user_trade_totals, trades.USER_TRADE_TOTALS_SQL),
    (trades.users_read, trades.USERS_READ_SQL),
    (trades.users_export, trades.USERS_EXPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_sorted_outputs_keep_their_order(spark, sf001):
    got = [tuple(r) for r in pairs.sort_pairs_distinct(spark, sf001).collect()]
    assert got == sorted(got)
    got = [tuple(r) for r in pairs.sort_triples_distinct_desc(spark, sf001).collect()]
    assert got == sorted(got, reverse=True)


def test_two_file_join_fails_naming_an_unmatched_id(spark, workdir):
    # Made-up names and values; id 2 has no value.
    rows = [("in/file1", 0, "1\tInes"), ("in/file1", 1, "2\tBo"), ("in/file2", 0, "1\t310")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    lines.write.parquet(f"{workdir}/paired_lines.parquet")
    with pytest.raises(Exception, match="join id 2 has a name but no value"):
        id_joins.two_file_join(spark, workdir).collect()


def physical(df) -> str:
    return physical_plan(df)


def test_map_only_jobs_do_not_shuffle(spark, sf001):
    assert "Exchange" not in physical(keyed_tokens.key_value_unpivot(spark, sf001))
    assert "Exchange" not in physical(trades.users_export(spark, sf001))
    assert "Exchange" not in physical(words.token_explode(spark, sf001))


def test_no_python_in_jvm_jobs(spark, sf001):
    for job, _ in JOBS:
        plan = physical(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<line:string>" in physical(traffic.traffic_totals(spark, sf001))
    assert "ReadSchema: struct<line:string>" in physical(words.word_count(spark, sf001))


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = physical(traffic.traffic_totals(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert "partial_try_sum" in plan or "partial_" in plan


def exchanges(df) -> list[str]:
    return [line.strip() for line in physical(df).splitlines() if "Exchange " in line and "Broadcast" not in line]


def test_id_join_is_one_shuffle(spark, sf001):
    found = exchanges(id_joins.two_file_join_matched(spark, sf001))
    assert len(found) == 1 and "hashpartitioning(id" in found[0]


def test_users_trades_join_reuses_the_aggregate_partitioning(spark, sf001):
    found = exchanges(trades.user_trade_totals(spark, sf001))
    assert len(found) == 2 and all("hashpartitioning" in e for e in found)


def test_secondary_sort_range_partitions_on_the_full_key(spark, sf001, monkeypatch):
    stored = []
    monkeypatch.setattr(ordering, "checkpointed", lambda df: stored.append(df) or df)
    pairs.pairs_secondary_sort(spark, sf001)
    plan = physical(stored[0])
    ranged = re.search(r"rangepartitioning\((.*?), \d+\)", plan).group(1)
    assert [key.split("#")[0] for key in ranged.split(", ")] == ["first", "second", "file_name", "line_no"]


def test_needle_metric_equals_needle_line_count(spark, sf001, workdir):
    from pyspark.sql import Observation

    observation = Observation("needle")
    out = f"{workdir}/wc"
    words.word_count_needle(spark, sf001, output=out, observation=observation)
    assert observation.get["needle_lines"] == words.needle_line_count(spark, sf001).first().lines
    lines = [r.value for r in spark.read.text(out).collect()]
    tokens = [line.rsplit("\t", 1)[0] for line in lines]
    assert tokens == sorted(tokens, key=lambda t: t.encode("utf-8"))
    assert len(lines) == words.word_count(spark, sf001).count()


def test_traffic_outputs_are_ordered_routed_and_quarantined(spark, sf001, workdir):
    out, bad, routed = f"{workdir}/totals", f"{workdir}/bad", f"{workdir}/routed"
    totals = traffic.traffic_totals(spark, sf001, output=out, quarantine=bad)
    lines = [r.value for r in spark.read.text(out).collect()]
    subscribers = [line.split("\t")[0] for line in lines]
    assert subscribers == sorted(subscribers, key=lambda s: s.encode("utf-8")) and len(lines) == totals.count()
    assert spark.read.parquet(bad).count() == traffic.traffic_invalid_lines(spark, sf001).count()
    traffic.traffic_totals_routed(spark, sf001, output=routed)
    for bucket in (0, 1):
        rows = [r.value.split("\t")[0] for r in spark.read.text(f"{routed}/bucket={bucket}").collect()]
        assert rows == sorted(rows, key=lambda s: s.encode("utf-8"))
        assert all((len(s) == 11) == (bucket == 0) for s in rows)


WRITERS = [
    (pairs.sort_pairs_distinct, lambda v: tuple(int(x) for x in v.split("\t")), False),
    (pairs.sort_triples_distinct_desc, lambda v: tuple(int(x) for x in v.split("\t")), True),
    (pairs.group_min_second, lambda v: int(v.split("\t")[0]), False),
    (pairs.group_min_first, lambda v: int(v.split("\t")[1]), False),
    (keyed_tokens.token_count_two_sources, lambda v: v.rsplit("\t", 1)[0].encode("utf-8"), False),
    (keyed_tokens.fourth_field_token_count, lambda v: v.rsplit("\t", 1)[0].encode("utf-8"), False),
    (keyed_tokens.fourth_field_initial_count, lambda v: v.rsplit("\t", 1)[0].encode("utf-8"), False),
    (words.word_count_tab, lambda v: v.rsplit("\t", 1)[0].encode("utf-8"), False),
]


@pytest.mark.parametrize("job,key,descending", WRITERS, ids=[w[0].__name__ for w in WRITERS])
def test_text_outputs_hold_every_row_in_order(spark, sf001, workdir, job, key, descending):
    out = f"{workdir}/out"
    rows = job(spark, sf001, output=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == rows.count()
    keys = [key(v) for v in lines]
    assert keys == sorted(keys, reverse=descending)


def test_unpivot_output_keeps_two_rows_per_line(spark, sf001, workdir):
    out = f"{workdir}/out"
    keyed_tokens.key_value_unpivot(spark, sf001, output=out)
    lines = spark.read.text(out).count()
    assert lines == 2 * spark.read.parquet(f"{sf001}/kv_lines.parquet").count()


def test_line_batches_hand_out_or_keep_the_splits(spark, sf001):
    handed = words.word_count_line_batches(spark, sf001)
    kept = words.word_count_line_batches(spark, sf001, distribute=False)
    assert "hashpartitioning(file_name" in physical(handed)
    assert "hashpartitioning(file_name" not in physical(kept)
    assert sorted(tuple(r) for r in handed.collect()) == sorted(tuple(r) for r in kept.collect())


def test_distinct_sorts_drop_copies_before_shuffling(spark, sf001):
    plan = physical(pairs.sort_pairs_distinct(spark, sf001))
    lines = plan.splitlines()
    hash_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[hash_exchange + 1:])
    assert "HashAggregate" in below and "rangepartitioning" in "\n".join(lines[:hash_exchange])
