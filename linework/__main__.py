"""Run a job from the command line: ``python -m linework [JOB] --tables DIR [--output OUT]``.

Without a job name the users-and-trades report runs, the default job of the
set. ``--tables`` is the folder holding the input tables as
``<name>.parquet``. Users can instead be read from a database with
``--jdbc-url`` (plus ``--jdbc-user``, ``--jdbc-password``, ``--jdbc-driver``),
split into parallel ranges of ``id``. The exit status is 0 on success and 1
on any failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linework.plans import activity, id_joins, keyed_tokens, pairs, trades, traffic, words
from linework.sources.database import read_users_jdbc

# Jobs that write an output folder, by name.
JOBS = {
    "user_trade_totals": trades.user_trade_totals,
    "word_count": words.word_count,
    "word_count_tab": words.word_count_tab,
    "word_count_needle": words.word_count_needle,
    "text_search_index": words.text_search_index,
    "token_spelling_suggestions": words.token_spelling_suggestions,
    "word_count_line_batches": words.word_count_line_batches,
    "traffic_totals": traffic.traffic_totals,
    "traffic_totals_routed": traffic.traffic_totals_routed,
    "traffic_records": traffic.traffic_records,
    "traffic_totals_by_day": traffic.traffic_totals_by_day,
    "subscriber_sessions": activity.subscriber_sessions,
    "host_peak_sessions": activity.host_peak_sessions,
    "host_traffic_ranking": activity.host_traffic_ranking,
    "two_file_join": id_joins.two_file_join,
    "two_file_join_matched": id_joins.two_file_join_matched,
    "group_min_second": pairs.group_min_second,
    "group_min_first": pairs.group_min_first,
    "pair_connected_groups": pairs.pair_connected_groups,
    "sort_pairs_distinct": pairs.sort_pairs_distinct,
    "sort_triples_distinct_desc": pairs.sort_triples_distinct_desc,
    "token_count_two_sources": keyed_tokens.token_count_two_sources,
    "key_value_unpivot": keyed_tokens.key_value_unpivot,
    "fourth_field_token_count": keyed_tokens.fourth_field_token_count,
    "fourth_field_initial_count": keyed_tokens.fourth_field_initial_count,
    "users_export": trades.users_export,
}
DEFAULT_JOB = "user_trade_totals"
WITH_QUARANTINE = {
    "user_trade_totals", "traffic_totals", "traffic_totals_routed", "two_file_join", "two_file_join_matched",
    "group_min_second", "group_min_first", "sort_pairs_distinct", "sort_triples_distinct_desc",
    "fourth_field_token_count", "fourth_field_initial_count",
    "subscriber_sessions", "host_peak_sessions", "host_traffic_ranking", "pair_connected_groups",
}
WITH_USERS = {"user_trade_totals", "users_export"}


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the runner's command line."""
    parser = argparse.ArgumentParser(prog="python -m linework", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB, choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="output folder, replaced")
    parser.add_argument("--quarantine", help="folder for rejected lines, where the job has one")
    parser.add_argument("--jdbc-url", help="read users from this database instead of users.parquet")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--jdbc-table", default="users")
    return parser.parse_args(argv)


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Run one job; 0 on success, 1 on failure (reported on stderr), 2 on bad arguments."""
    try:
        args = parse_args(argv)
    except SystemExit as exit_:
        return exit_.code if isinstance(exit_.code, int) else 2
    try:
        session = spark or SparkSession.builder.appName(f"linework-{args.job}").getOrCreate()
        kwargs: dict = {"output": args.output}
        if args.quarantine and args.job in WITH_QUARANTINE:
            kwargs["quarantine"] = args.quarantine
        if args.jdbc_url and args.job in WITH_USERS:
            props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password), ("driver", args.jdbc_driver)) if v}
            kwargs["users"] = read_users_jdbc(session, args.jdbc_url, props, table=args.jdbc_table)
        result = JOBS[args.job](session, args.tables, **kwargs)
        for name, value in getattr(getattr(result, "observation", None), "get", {}).items():
            print(f"{name}: {value}")
    except Exception as error:  # every failure becomes a non-zero exit status
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


def main() -> None:
    """Console entry point: run with the process arguments and exit with the status."""
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
