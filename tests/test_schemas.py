"""Every job's output columns and types, as the job documents them."""

from __future__ import annotations

import os

import pytest

from linework.plans import cli, id_joins, keyed_tokens, pairs, trades, traffic, words

SCHEMAS = [
    (words.word_count, "token:string,n:bigint"),
    (words.word_count_tab, "token:string,n:bigint"),
    (words.word_count_by_file, "file_name:string,token:string,n:bigint"),
    (words.word_count_needle, "token:string,n:bigint"),
    (words.word_count_line_batches, "token:string,n:bigint"),
    (cli.word_count_cli, "token:string,n:bigint"),
    (words.token_explode, "file_name:string,line_no:bigint,position:int,token:string"),
    (words.needle_line_count, "lines:bigint"),
    (words.line_batches, "file_name:string,line_no:bigint,batch:bigint,value:string"),
    (words.approx_distinct_tokens, "distinct_tokens:bigint"),
    (words.approx_heavy_tokens, "token:string,n:bigint"),
    (keyed_tokens.key_value_split, "file_name:string,line_no:bigint,key:string,value:string"),
    (keyed_tokens.key_value_unpivot, "token:string,n:bigint"),
    (keyed_tokens.comma_token_count, "token:string,n:bigint"),
    (keyed_tokens.token_sources_union, "token:string,n:bigint"),
    (keyed_tokens.token_count_two_sources, "token:string,n:bigint"),
    (keyed_tokens.csv_short_lines, "file_name:string,line_no:bigint,line:string,fields:int"),
    (keyed_tokens.fourth_field_token_count, "token:string,n:bigint"),
    (keyed_tokens.fourth_field_initial_count, "token:string,n:bigint"),
    (traffic.traffic_records, "file_name:string,line_no:bigint,arrived_at:timestamp,subscriber:string,up_packets:bigint,down_packets:bigint,up_payload:bigint,down_payload:bigint"),
    (traffic.traffic_invalid_lines, "file_name:string,line_no:bigint,line:string,reason:string"),
    (traffic.traffic_totals, "subscriber:string,up_packets:bigint,down_packets:bigint,up_payload:bigint,down_payload:bigint"),
    (traffic.traffic_totals_routed, "subscriber:string,up_packets:bigint,down_packets:bigint,up_payload:bigint,down_payload:bigint,bucket:int"),
    (traffic.traffic_totals_by_day, "day:date,subscriber:string,up_packets:bigint,down_packets:bigint,up_payload:bigint,down_payload:bigint"),
    (traffic.traffic_peak_day, "subscriber:string,day:date,payload:bigint"),
    (traffic.approx_distinct_subscribers, "day:date,subscribers:bigint"),
    (pairs.group_min_second, "first:bigint,min_second:bigint"),
    (pairs.group_min_first, "min_first:bigint,second:bigint"),
    (pairs.sort_pairs_distinct, "first:bigint,second:bigint"),
    (pairs.sort_triples_distinct_desc, "first:bigint,second:bigint,third:bigint"),
    (pairs.pairs_secondary_sort, "first:bigint,position:bigint,second:bigint"),
    (pairs.pair_invalid_lines, "source:string,file_name:string,line_no:bigint,line:string,reason:string"),
    (id_joins.join_lines_tagged, "tag:string,file_name:string,line_no:bigint,line:string"),
    (id_joins.two_file_join, "id:bigint,name:string,value:string"),
    (id_joins.two_file_join_matched, "id:bigint,name:string,value:string"),
    (id_joins.join_invalid_lines, "file_name:string,line_no:bigint,line:string,reason:string"),
    (trades.trade_records, "file_name:string,line_no:bigint,id:string,amount:bigint"),
    (trades.trade_invalid_lines, "file_name:string,line_no:bigint,line:string,reason:string"),
    (trades.trade_totals, "id:string,total:bigint,trades:bigint"),
    (trades.user_trade_totals, "id:string,name:string,total:bigint"),
    (trades.users_read, "id:int,name:string"),
    (trades.users_export, "id:int,name:string"),
]


@pytest.mark.parametrize("job,schema", SCHEMAS, ids=[job.__name__ for job, _ in SCHEMAS])
def test_output_schema(spark, data_root, job, schema):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    assert df.schema.simpleString() == f"struct<{schema}>"
