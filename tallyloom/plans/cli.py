"""Command line: ``python -m tallyloom JOB --input DIR --output DIR``.

``--input`` is the folder holding the input tables; jobs that quarantine
rejected rows take ``--quarantine DIR``. Table transfers use their own
arguments:

* ``copy_adult_users --input TABLES --target PATH_OR_JDBC_URL [--table NAME]``
* ``load_employee_records --records PATH --target PATH_OR_JDBC_URL [--format avro]``
* ``upsert_employee_records --employees PATH --records PATH --output PATH``

What other jobs have stored is asked without reading their input again:

* ``search_stored_index --stored INDEX --terms WORD... --output PATH``
* ``clients_in_period --stored SUMMARIES --days FIRST LAST --output PATH``

Streaming jobs (``stream_*``) watch the input table's files and keep their
progress in ``--checkpoint``; ``--once`` processes what is there and stops.
"""

from __future__ import annotations

import argparse
import json

from tallyloom.plans import jobs
from tallyloom.session import build_session
from tallyloom.sources.tables import read_table_stream
from tallyloom.streaming import jobs as streaming

JOBS = {
    "requests_per_ip": jobs.requests_per_ip,
    "requests_per_ip_action": jobs.requests_per_ip_action,
    "path_daily_health": jobs.path_daily_health,
    "next_action_shares": jobs.next_action_shares,
    "access_log_archive": jobs.access_log_archive,
    "follow_graph_growth": jobs.follow_graph_growth,
    "follow_periods": jobs.follow_history,
    "win_rate_breaks": jobs.win_rate_breaks,
    "file_keywords": jobs.file_keywords,
    "word_file_counts": jobs.word_file_counts,
    "word_counts_with_counters": jobs.word_file_counts,
    "top_three_files_per_word": jobs.top_three_files_per_word,
    "top_ten_word_counts": jobs.top_ten_word_counts,
    "word_postings": jobs.word_postings,
    "compact_corpus": jobs.compact_corpus,
    "compact_then_index": jobs.compact_then_index,
    "pack_corpus_by_size": jobs.pack_corpus_by_size,
    "stored_search_index": jobs.stored_search_index,
    "daily_client_summaries": jobs.daily_client_summaries,
    "frequent_action_paths": jobs.frequent_action_paths,
    "game_win_rates": jobs.game_win_rates,
    "heroes_above_half": jobs.heroes_above_half,
    "hero_rate_bands": jobs.hero_rate_bands,
    "rate_prefix_groups": jobs.rate_prefix_groups,
    "adjacency_lists": jobs.adjacency_lists,
    "follower_lists": jobs.follower_lists,
    "mutual_follows": jobs.mutual_follows,
    "common_followees": jobs.common_followees,
    "common_followers": jobs.common_followers,
    "total_sort_numbers": jobs.total_sort_numbers,
    "numeric_sort_numbers": jobs.numeric_sort_numbers,
    "smallest_ten_numbers": jobs.smallest_ten_numbers,
    "number_range_buckets": jobs.number_range_buckets,
    "department_lookup_broadcast": jobs.department_lookup_broadcast,
    "department_lookup_shuffle": jobs.department_lookup_shuffle,
    "inverted_index": jobs.inverted_index_of_tables,
    "parse_game_lines": jobs.parse_game_lines,
    "follow_edges": jobs.follow_edges,
    "follow_graph_store": jobs.follow_graph_store,
    "export_employees_by_age": jobs.export_employees_by_age,
    "export_all_employees": jobs.export_all_employees,
}
NO_QUARANTINE = {"word_file_counts", "word_counts_with_counters", "top_three_files_per_word",
                 "top_ten_word_counts", "word_postings", "compact_corpus", "compact_then_index",
                 "total_sort_numbers", "inverted_index", "export_employees_by_age",
                 "export_all_employees", "follow_graph_growth",
                 "follow_periods", "file_keywords", "access_log_archive",
                 "pack_corpus_by_size", "stored_search_index"}
TRANSFERS = ("copy_adult_users", "load_employee_records", "upsert_employee_records",
             "employee_feed_reconciliation")
# Questions to results that other jobs have stored.
SEARCHES = {
    "search_stored_index": lambda spark, args: jobs.search_stored_index(spark, args.stored, args.output, args.terms),
    "clients_in_period": lambda spark, args: jobs.clients_in_period(spark, args.stored, args.output, *args.days),
}
# Streaming jobs: (input table, start function, takes a quarantine folder).
STREAMS = {
    "stream_requests_per_ip": ("access_log", streaming.start_requests_per_ip, True),
    "stream_ip_windows": ("access_log", streaming.start_ip_windows, False),
    "stream_log_dedupe": ("access_log", streaming.start_log_dedupe, False),
    "stream_ip_sessions": ("access_log", streaming.start_ip_sessions, True),
    "stream_word_counts": ("corpus_lines", streaming.start_word_counts, False),
    "stream_win_rates": ("game_lines", streaming.start_win_rates, True),
    "stream_follower_counts": ("follow_lists", streaming.start_follower_counts, True),
    "stream_current_follows": ("follow_changes", streaming.start_current_follows, False),
}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="tallyloom")
    parser.add_argument("job", choices=sorted([*JOBS, *TRANSFERS, *SEARCHES, *STREAMS]))
    parser.add_argument("--input", help="folder holding the input tables")
    parser.add_argument("--output", help="output folder (replaced)")
    parser.add_argument("--quarantine", help="folder for rejected rows")
    parser.add_argument("--target", help="table to append to: a Parquet path or a jdbc: URL")
    parser.add_argument("--table", help="database table name for a jdbc: URL")
    parser.add_argument("--records", help="record file or folder")
    parser.add_argument("--employees", help="employee table: a Parquet path, or a jdbc: URL to compare with")
    parser.add_argument("--stored", help="search index or daily summaries that an earlier job wrote")
    parser.add_argument("--terms", nargs="+", help="words that the files must contain")
    parser.add_argument("--days", nargs=2, metavar=("FIRST", "LAST"), help="first and last day, as YYYY-MM-DD")
    parser.add_argument("--format", default=None, help="record file format: avro or parquet")
    parser.add_argument("--checkpoint", help="streaming progress folder (shared storage)")
    parser.add_argument("--once", action="store_true",
                        help="streaming: process the files available now, then stop")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    extra = {"quarantine": args.quarantine} if args.quarantine else {}
    if args.job in STREAMS:
        table, start, quarantines = STREAMS[args.job]
        source = read_table_stream(spark, args.input, table)
        extra_args = (args.quarantine,) if quarantines else ()
        started = start(source, args.output, args.checkpoint, *extra_args, once=args.once)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
        result = {"output": args.output, "checkpoint": args.checkpoint}
    elif args.job in SEARCHES:
        result = SEARCHES[args.job](spark, args)
    elif args.job == "copy_adult_users":
        result = jobs.copy_adult_users(spark, args.input, args.target, args.table)
    elif args.job == "load_employee_records":
        result = jobs.load_employee_records(spark, args.records, args.target, args.quarantine,
                                            fmt=args.format or "avro", table=args.table)
    elif args.job == "upsert_employee_records":
        result = jobs.upsert_employee_records(spark, args.employees, args.records, args.output,
                                              args.quarantine, fmt=args.format or "parquet")
    elif args.job == "employee_feed_reconciliation":
        result = jobs.employee_feed_reconciliation(
            spark, args.employees, args.records, args.output, args.quarantine,
            fmt=args.format or "parquet", table=args.table)
    elif args.job in NO_QUARANTINE:
        result = JOBS[args.job](spark, args.input, args.output)
    else:
        result = JOBS[args.job](spark, args.input, args.output, **extra)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
