"""Token operators on small hand-built inputs, including odd lines."""

from __future__ import annotations

from pyspark.sql import Observation

from linework.operators import tokens
from linework.plans.words import observed_word_count


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i // 3}", i % 3, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")


def as_dict(df):
    return {r.token: r.n for r in df.collect()}


def test_word_count_counts_empty_tokens_and_keeps_case(spark):
    df = lines_df(spark, ["a b\tc", " a  b ", "", "\t\t", "A a,"])
    assert as_dict(tokens.word_count(df)) == {"a": 2, "b": 2, "c": 1, "": 3, "A": 1, "a,": 1}


def test_word_count_tab_keeps_spaces(spark):
    df = lines_df(spark, ["a b\tc", " a  b ", "", "\t\t", "A a,"])
    assert as_dict(tokens.word_count_tab(df)) == {"a b": 1, "c": 1, " a  b ": 1, "": 1, "A a,": 1}


def test_token_positions(spark):
    df = lines_df(spark, [" x"])
    rows = tokens.explode_tokens(df, keep=("file_name", "line_no"), position=True).collect()
    assert [(r.position, r.token) for r in rows] == [(0, ""), (1, "x")]


def test_key_value_split_and_unpivot(spark):
    df = lines_df(spark, ["a\tb\tc", "solo", "", "\tv", "k\t"])
    kv = tokens.key_value_split(df, keep=())
    assert [(r.key, r.value) for r in kv.collect()] == [("a", "b\tc"), ("solo", ""), ("", ""), ("", "v"), ("k", "")]
    rows = tokens.unpivot_key_value(kv).collect()
    assert len(rows) == 10 and all(r.n == 1 for r in rows)


def test_two_sources_stack_and_sum(spark):
    kv = lines_df(spark, ["a\tb\tc", "solo", "", "\tv", "k\t"])
    csv = lines_df(spark, ["a,k,a"])
    stacked = tokens.union_weighted([tokens.key_value_tokens(kv), tokens.comma_tokens(csv)])
    assert stacked.count() == 13
    assert dict(stacked.dtypes) == {"token": "string", "n": "bigint"}
    assert as_dict(tokens.sum_weights(stacked)) == {"": 5, "a": 3, "b\tc": 1, "k": 2, "solo": 1, "v": 1}


def test_fourth_field_given_example(spark):
    df = lines_df(spark, ["a,b,c,d", "b,b,f,e", "a,a,c,f"])
    assert as_dict(tokens.semi_join_token_count(df)) == {"d": 1, "e": 1, "f": 2}
    assert as_dict(tokens.semi_join_initial_count(df)) == {"d": 1, "e": 1, "f": 2}


def test_fourth_field_shared_initials(spark):
    df = lines_df(spark, ["dog,fox,cat,dot", "dot,dot,ant,fig"])
    assert as_dict(tokens.semi_join_token_count(df)) == {"dot": 3, "fig": 1}
    assert as_dict(tokens.semi_join_initial_count(df)) == {"dog": 1, "dot": 3, "fig": 1, "fox": 1}


def test_fourth_field_is_not_last_and_short_lines_are_ignored(spark):
    df = lines_df(spark, ["a,b,c,d,e", "a,b,c,", "d,d,d", ",,,", "x,,y,"])
    assert as_dict(tokens.semi_join_token_count(df)) == {"d": 1}
    short = {r.line: r.fields for r in tokens.short_lines(df).collect()}
    assert short == {"a,b,c,": 3, "d,d,d": 3, ",,,": 0, "x,,y,": 3}


def test_empty_fourth_field_belongs_to_the_set_but_never_to_initials(spark):
    df = lines_df(spark, ["a,b,c,,e", "q,,r,s"])
    assert as_dict(tokens.semi_join_token_count(df)) == {"": 2, "s": 1}
    assert as_dict(tokens.semi_join_initial_count(df)) == {"s": 1}


def test_needle_metric_counts_lines_once(spark):
    # Made-up lines: "othello" matches inside a word, "Hello" does not match.
    df = lines_df(spark, ["hello you hello", "othello me", "Hello", "", "  hello"])
    for ordered in (False, True):
        obs = Observation(f"needle_{ordered}")
        counts = observed_word_count(df, obs, ordered=ordered)
        rows = counts.collect()
        assert obs.get["needle_lines"] == 3
        assert sum(r.n for r in rows) == sum(len(t) for t in [["hello", "you", "hello"], ["othello", "me"], ["Hello"], [""], ["", "", "hello"]])


def test_initials_are_code_points_and_case_sensitive(spark):
    df = lines_df(spark, ["x,y,z,😀a", "😀b,Dog,dog,q", " s,t,u, v"])
    got = as_dict(tokens.semi_join_initial_count(df))
    assert got == {"😀a": 1, "😀b": 1, "q": 1, " s": 1, " v": 1}
