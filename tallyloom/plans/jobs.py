"""Standalone jobs: read input locations, write output locations.

Every job takes the folder holding the input tables (``<name>.parquet``),
an output folder that it replaces, and where it applies a quarantine folder
that receives the rejected raw rows (as Parquet) of the same run. They
return a small dict of facts about the run (counters, paths) for logging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import layouts
from tallyloom.functions.times import utc_day
from tallyloom.operators import corpus as C
from tallyloom.operators import games as GM
from tallyloom.operators import graph as GR
from tallyloom.operators import logs as L
from tallyloom.operators import numbers as N
from tallyloom.operators import staff as S
from tallyloom.operators.action_paths import frequent_action_paths as frequent_paths
from tallyloom.operators.common import Parsed
from tallyloom.operators.daily_clients import clients_in_periods, daily_summaries, merged_summaries
from tallyloom.operators.follow_history import daily_growth, follow_periods
from tallyloom.operators.packing import pack_lines
from tallyloom.operators.search_index import add_to_index, search_stored_index as search_index
from tallyloom.sources.graphs import write_graph
from tallyloom.sources.jdbc import append_db_table, read_db_table
from tallyloom.sources.keyvalue import read_pairs, write_pairs
from tallyloom.sources.records import read_records
from tallyloom.sources.sinks import replace_partitions, replace_table, undo_unfinished, write_lines, write_parquet
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import read_corpus, read_word_counts


def _quarantine(parsed: Parsed, quarantine: str | None) -> None:
    if quarantine:
        parsed.rejected.write.mode("overwrite").parquet(quarantine)


def _ordered_text(lines: DataFrame, output: str, files: int | None = None, by: str = "value") -> None:
    """Write text lines so that the part files, in name order, are in order."""
    if files:
        lines = lines.repartitionByRange(files, by).sortWithinPartitions(by)
    write_lines(lines, output)


# ---------------------------------------------------------------- access log

def requests_per_ip(spark: SparkSession, tables: str, output: str,
                    quarantine: str | None = None) -> dict:
    """``ip<TAB>n`` lines: accepted requests per client IP."""
    parsed = L.parse_access_log(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    counts = L.requests_per_key(parsed.accepted, ["ip"])
    write_lines(layouts.key_tab_value(counts, "ip", "n"), output)
    return {"output": output}


def requests_per_ip_action(spark: SparkSession, tables: str, output: str,
                           quarantine: str | None = None) -> dict:
    """``ip++action<TAB>n`` lines: accepted requests per (IP, action)."""
    parsed = L.parse_access_log(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    write_lines(layouts.ip_action_line(L.requests_per_key(parsed.accepted, ["ip", "action"])), output)
    return {"output": output}


# -------------------------------------------------------------------- corpus

def word_file_counts(spark: SparkSession, tables: str, output: str) -> dict:
    """``word<TAB>file---n`` lines, with the run's line and word counters."""
    counts, obs = C.observed_word_counts(read_table(spark, tables, "corpus_lines"))
    write_lines(layouts.word_file_n(counts), output)
    return {"output": output, **obs.get}


def top_three_files_per_word(spark: SparkSession, tables: str, output: str) -> dict:
    counts = C.word_file_counts(read_table(spark, tables, "corpus_lines"))
    write_lines(layouts.word_file_n(C.top_files_per_word(counts, 3)), output)
    return {"output": output}


def top_ten_word_counts(spark: SparkSession, tables: str, output: str) -> dict:
    counts = C.word_file_counts(read_table(spark, tables, "corpus_lines"))
    write_lines(layouts.word_file_n(C.top_distinct_counts(counts, 10)).coalesce(1), output)
    return {"output": output}


def word_postings(spark: SparkSession, tables: str, output: str) -> dict:
    """``word<TAB>(file-->n<TAB>)*`` lines."""
    counts = C.word_file_counts(read_table(spark, tables, "corpus_lines"))
    write_lines(layouts.postings_line(C.word_postings(counts)), output)
    return {"output": output}


#: Bytes of text in each file of a compacted corpus, unless a number of files is chosen.
COMPACTED_BYTES = 256 << 20


def _compact(pairs: DataFrame, output: str, fmt: str, files: int | None) -> dict:
    """Write (file, line) pairs as ``files`` key/value files, or as many as their bytes ask for."""
    if files is None:
        size = pairs.agg(F.sum(F.octet_length("line") + F.octet_length("file"))).first()[0] or 0
        files = max(1, -(-size // COMPACTED_BYTES))
    write_pairs(pairs.repartition(files), output, "file", "line", fmt)
    return {"output": output, "files": files}


def compact_corpus(spark: SparkSession, tables: str, output: str, fmt: str = "parquet",
                   files: int | None = None) -> dict:
    """(file, line) pairs of every non-empty corpus line in few key/value files."""
    return _compact(C.non_empty_lines(C.with_file(read_table(spark, tables, "corpus_lines"))), output, fmt, files)


def compact_text_files(spark: SparkSession, paths: str | list[str], output: str,
                       fmt: str = "parquet", files: int | None = None) -> dict:
    """The same compaction over plain text files (one small file per name)."""
    return _compact(C.non_empty_lines(C.with_file(read_corpus(spark, paths))), output, fmt, files)


def pack_corpus_by_size(spark: SparkSession, tables: str, output: str, target_bytes: int = 128 << 20) -> dict:
    """Merge the corpus into key/value files of about ``target_bytes`` of text each.

    ``output/files/output=<n>/`` holds one file of (key, value) pairs, the
    base name of the text file and the line. ``output/contents`` tells which
    lines of which text file lie where.
    """
    packed, root = pack_lines(read_table(spark, tables, "corpus_lines"), target_bytes), output.rstrip("/")
    pairs = C.with_file(packed.lines).select("output", F.col("file").alias("key"), F.col("line").alias("value"))
    write_parquet(pairs.repartition("output"), f"{root}/files", partition_by=["output"])
    write_parquet(packed.contents, f"{root}/contents")
    return {"files": f"{root}/files", "contents": f"{root}/contents"}


def stored_search_index(spark: SparkSession, tables: str, output: str) -> dict:
    """Add the corpus to the search index stored at ``output``; files it has already are skipped."""
    return {"output": output, **add_to_index(read_table(spark, tables, "corpus_lines"), output)}


def search_stored_index(spark: SparkSession, index: str, output: str, terms: list[str]) -> dict:
    """Files that contain every term, ranked, as Parquet, from the stored index alone."""
    write_parquet(search_index(spark, index, terms), output)
    return {"output": output}


def inverted_index(spark: SparkSession, compacted: str, output: str, fmt: str = "parquet") -> dict:
    """``token<TAB>(file<4 blanks>)*`` lines from a compacted key/value file."""
    pairs = read_pairs(spark, compacted, "file", "line", fmt)
    write_lines(layouts.index_line(C.inverted_index(pairs)), output)
    return {"output": output}


def compact_then_index(spark: SparkSession, tables: str, output: str, fmt: str = "parquet",
                       files: int | None = None) -> dict:
    """Compact into ``output/compacted``, then index it into ``output/index``.

    The index reads only the compacted output, and only after compaction has
    been written; an exception in either stage fails the job.
    """
    staged = f"{output.rstrip('/')}/compacted"
    index = f"{output.rstrip('/')}/index"
    compact_corpus(spark, tables, staged, fmt, files)
    inverted_index(spark, staged, index, fmt)
    return {"compacted": staged, "index": index}


# --------------------------------------------------------------- game results

def game_win_rates(spark: SparkSession, tables: str, output: str,
                   quarantine: str | None = None, threshold: float | None = None) -> dict:
    """``name<TAB>rate`` lines; with ``threshold`` only rates strictly above it."""
    parsed = GM.parse_game_lines(read_table(spark, tables, "game_lines"))
    _quarantine(parsed, quarantine)
    rates = GM.win_rates(parsed.accepted)
    if threshold is not None:
        rates = rates.where(F.col("rate") > threshold)
    write_lines(layouts.key_tab_value(rates, "name", "rate"), output)
    return {"output": output}


def heroes_above_half(spark: SparkSession, tables: str, output: str,
                      quarantine: str | None = None) -> dict:
    return game_win_rates(spark, tables, output, quarantine, threshold=0.5)


def hero_rate_bands(spark: SparkSession, tables: str, output: str,
                    quarantine: str | None = None) -> dict:
    """``band=<b>/`` folders of ``name===========rate`` lines, ascending by rate.

    Rows are range-partitioned on (band, rate), so a band spreads over
    several tasks, and each band folder's part files are in order.
    """
    parsed = GM.parse_rate_lines(read_table(spark, tables, "rate_lines"))
    _quarantine(parsed, quarantine)
    banded = GM.rate_bands(parsed.accepted).orderBy("band", "rate", "name")
    layouts.band_line(banded).write.mode("overwrite").partitionBy("band").text(output)
    return {"output": output}


def rate_prefix_groups(spark: SparkSession, tables: str, output: str,
                       quarantine: str | None = None) -> dict:
    """``prefix<TAB>(name<blank>)*`` lines, highest prefix first."""
    parsed = GM.parse_rate_lines(read_table(spark, tables, "rate_lines"))
    _quarantine(parsed, quarantine)
    write_lines(layouts.prefix_line(GM.rate_prefix_groups(parsed.accepted)), output)
    return {"output": output}


# ---------------------------------------------------------------- follow graph

def _follow(spark: SparkSession, tables: str, quarantine: str | None) -> DataFrame:
    parsed = GR.parse_follow_lines(read_table(spark, tables, "follow_lists"))
    _quarantine(parsed, quarantine)
    return parsed.accepted


def adjacency_lists(spark: SparkSession, tables: str, output: str,
                    quarantine: str | None = None) -> dict:
    """``user<TAB>list<TAB>list...`` lines."""
    write_lines(layouts.user_lists_line(GR.adjacency_lists(_follow(spark, tables, quarantine))), output)
    return {"output": output}


def follower_lists(spark: SparkSession, tables: str, output: str,
                   quarantine: str | None = None) -> dict:
    """``user<TAB>f1,f2,...`` lines."""
    edges = GR.follow_edges(_follow(spark, tables, quarantine))
    write_lines(layouts.follower_line(GR.follower_lists(edges)), output)
    return {"output": output}


def mutual_follows(spark: SparkSession, tables: str, output: str,
                   quarantine: str | None = None) -> dict:
    """``a-b`` lines."""
    edges = GR.follow_edges(_follow(spark, tables, quarantine))
    write_lines(layouts.pair_line(GR.mutual_seen_twice(edges)), output)
    return {"output": output}


def common_followees(spark: SparkSession, tables: str, output: str,
                     quarantine: str | None = None) -> dict:
    """``a-b:<TAB>x,y`` lines."""
    edges = GR.follow_edges(_follow(spark, tables, quarantine))
    write_lines(layouts.shared_line(GR.common_followees(edges)), output)
    return {"output": output}


def common_followers(spark: SparkSession, tables: str, output: str,
                     quarantine: str | None = None) -> dict:
    """``a-b:<TAB>x,y`` lines."""
    edges = GR.follow_edges(_follow(spark, tables, quarantine))
    write_lines(layouts.shared_line(GR.common_followers(edges)), output)
    return {"output": output}


# -------------------------------------------------------------------- numbers

def total_sort_numbers(spark: SparkSession, tables: str, output: str, files: int = 5) -> dict:
    """Distinct line texts in binary order, in ``files`` ordered part files."""
    keys = N.distinct_text_keys(read_table(spark, tables, "number_lines"))
    _ordered_text(keys.select(F.col("n").alias("value")), output, files)
    return {"output": output}


def numeric_sort_numbers(spark: SparkSession, tables: str, output: str,
                         quarantine: str | None = None) -> dict:
    """Accepted values ascending, one per line, in ordered part files."""
    parsed = N.parse_numbers(read_table(spark, tables, "number_lines"))
    _quarantine(parsed, quarantine)
    ordered = parsed.accepted.orderBy("n", "line_id")
    write_lines(ordered.select(F.col("n").cast("string").alias("value")), output)
    return {"output": output}


def smallest_ten_numbers(spark: SparkSession, tables: str, output: str,
                         quarantine: str | None = None) -> dict:
    parsed = N.parse_numbers(read_table(spark, tables, "number_lines"))
    _quarantine(parsed, quarantine)
    smallest = N.smallest_distinct(parsed.accepted, 10).coalesce(1)
    write_lines(smallest.select(F.col("n").cast("string").alias("value")), output)
    return {"output": output}


def number_range_buckets(spark: SparkSession, tables: str, output: str,
                         quarantine: str | None = None) -> dict:
    """``bucket=<b>/`` folders of values, one per fixed range."""
    parsed = N.parse_numbers(read_table(spark, tables, "number_lines"))
    _quarantine(parsed, quarantine)
    buckets = N.range_buckets(parsed.accepted)
    (buckets.select("bucket", F.col("n").cast("string").alias("value"))
     .write.mode("overwrite").partitionBy("bucket").text(output))
    return {"output": output}


# ---------------------------------------------------------------------- staff

def department_lookup_broadcast(spark: SparkSession, tables: str, output: str,
                                quarantine: str | None = None) -> dict:
    """``line<TAB>dept_name`` for each distinct employee line (``null`` if none)."""
    parsed = S.parse_employee_lines(read_table(spark, tables, "emp_lines"))
    _quarantine(parsed, quarantine)
    deps = S.department_names(read_table(spark, tables, "dept_lines"))
    joined = S.lookup_join(parsed.accepted, deps, "broadcast").select("line", "dept_name").distinct()
    write_lines(layouts.key_tab_value(joined, "line", "dept_name"), output)
    return {"output": output}


def department_lookup_shuffle(spark: SparkSession, tables: str, output: str,
                              quarantine: str | None = None) -> dict:
    """``id<TAB>name<TAB>dept_name`` for every employee line (empty if none)."""
    parsed = S.parse_employee_lines(read_table(spark, tables, "emp_lines"))
    _quarantine(parsed, quarantine)
    deps = S.department_names(read_table(spark, tables, "dept_lines"))
    joined = S.lookup_join(parsed.accepted, deps, "shuffle")
    write_lines(layouts.fields_line(joined, ["id", "name", "dept_name"], "\t", ""), output)
    return {"output": output}


def append_rows(df: DataFrame, target: str, table: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append into an existing table: a JDBC URL with ``table``, or a Parquet path."""
    if target.startswith("jdbc:"):
        append_db_table(df, target, table, properties)
    else:
        write_parquet(df, target, mode="append")


def copy_adult_users(spark: SparkSession, tables: str, target: str, table: str | None = None,
                     properties: dict[str, str] | None = None) -> dict:
    """Append users older than 10, one row per id, into the backup table."""
    users = read_table(spark, tables, "user_accounts").where(F.col("age") > 10)
    append_rows(S.smallest_row_per_key(users, ["id"], ["name", "age"]), target, table, properties)
    return {"target": target}


def load_employee_records(spark: SparkSession, records: str, target: str,
                          quarantine: str | None = None, fmt: str = "avro",
                          table: str | None = None, properties: dict[str, str] | None = None) -> dict:
    """Parse a ``content``-only record file and append one row per id."""
    parsed = S.parse_employee_records(read_records(spark, records, "content string", fmt))
    _quarantine(parsed, quarantine)
    append_rows(S.surviving_records(parsed.accepted), target, table, properties)
    return {"target": target}


def upsert_employee_records(spark: SparkSession, employees: str, records: str, output: str,
                            quarantine: str | None = None, fmt: str = "parquet") -> dict:
    """Merge the surviving records into the employee table by id.

    The merged table takes the place of ``output``, which may be the employee
    table itself; rerunning gives the same table again. The table replaced
    stays beside it, under the name returned as ``previous``.
    """
    parsed = S.parse_employee_records(read_records(spark, records, "content string", fmt))
    _quarantine(parsed, quarantine)
    merged = S.upsert_by_id(spark.read.parquet(employees), S.surviving_records(parsed.accepted))
    return {"output": output, "previous": replace_table(merged, output)}


def export_employees(spark: SparkSession, tables: str, output: str,
                     one_per_age: bool = True) -> dict:
    """``id name age department`` lines of employees outside department 2,
    ascending by age.

    With ``one_per_age`` (the default) only ONE employee per age is exported
    (smallest id); pass ``one_per_age=False`` to export every employee.
    """
    staff = read_table(spark, tables, "employees").where(F.col("department") != 2)
    if one_per_age:
        staff = S.smallest_row_per_key(staff, ["age"], ["id", "name", "department"])
    ordered = S.export_order(staff.select("id", "name", "age", "department"))
    write_lines(layouts.fields_line(ordered, ["id", "name", "age", "department"]), output)
    return {"output": output}


def inverted_index_of_tables(spark: SparkSession, tables: str, output: str) -> dict:
    """``token<TAB>(file<4 blanks>)*`` lines straight from the corpus table."""
    pairs = C.non_empty_lines(C.with_file(read_table(spark, tables, "corpus_lines")))
    write_lines(layouts.index_line(C.inverted_index(pairs)), output)
    return {"output": output}


def parse_game_lines(spark: SparkSession, tables: str, output: str,
                     quarantine: str | None = None) -> dict:
    """Typed game lines as Parquet; rejected lines (line_id, line) quarantined."""
    parsed = GM.parse_game_lines(read_table(spark, tables, "game_lines"))
    _quarantine(parsed, quarantine)
    write_parquet(parsed.accepted, output)
    return {"output": output}


def follow_edges(spark: SparkSession, tables: str, output: str,
                 quarantine: str | None = None) -> dict:
    """(line_id, src, dst) edges as Parquet; lines without a colon quarantined."""
    write_parquet(GR.follow_edges(_follow(spark, tables, quarantine)), output)
    return {"output": output}


def export_employees_by_age(spark: SparkSession, tables: str, output: str) -> dict:
    """ONE employee per age outside department 2; see ``export_employees``."""
    return export_employees(spark, tables, output, one_per_age=True)


def export_all_employees(spark: SparkSession, tables: str, output: str) -> dict:
    """Every employee outside department 2, ascending by age."""
    return export_employees(spark, tables, output, one_per_age=False)


def copy_table(spark: SparkSession, source: DataFrame, target: str, where: str = "age > 10",
               key: str = "id", order: list[str] | None = None, table: str | None = None,
               properties: dict[str, str] | None = None) -> dict:
    """Copy the rows of ``source`` matching ``where`` into ``target``, one per ``key``.

    The surviving row per key is the smallest by ``order`` (default: the
    other columns in order, NULLs first). ``source`` can be any DataFrame,
    e.g. ``sources.jdbc.read_db_table(...)`` with the condition pushed into
    the database.
    """
    order = order or [c for c in source.columns if c != key]
    rows = S.smallest_row_per_key(source.where(where), [key], order)
    append_rows(rows.select(*source.columns), target, table, properties)
    return {"target": target}


def path_daily_health(spark: SparkSession, tables: str, output: str, quarantine: str | None = None) -> dict:
    """Daily requests, clients, failures and bytes per web path, as Parquet."""
    parsed = L.parse_web_requests(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    write_parquet(L.path_daily_health(parsed.accepted), output)
    return {"output": output}


def next_action_shares(spark: SparkSession, tables: str, output: str, quarantine: str | None = None) -> dict:
    """Shares of the actions that follow each action in a session, as Parquet."""
    parsed = L.parse_access_log(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    write_parquet(L.next_action_shares(parsed.accepted), output)
    return {"output": output}


def follow_graph_growth(spark: SparkSession, tables: str, output: str) -> dict:
    """The follow graph's daily growth, as Parquet."""
    write_parquet(daily_growth(read_table(spark, tables, "follow_changes")), output)
    return {"output": output}


def employee_feed_reconciliation(spark: SparkSession, employees: str, records: str, output: str,
                                 quarantine: str | None = None, fmt: str = "parquet", table: str | None = None,
                                 properties: dict[str, str] | None = None) -> dict:
    """Differences between delivered records and the employee table, as Parquet.

    ``employees`` is a Parquet path, or a ``jdbc:`` URL with its ``table``.
    """
    parsed = S.parse_employee_records(read_records(spark, records, "content string", fmt))
    _quarantine(parsed, quarantine)
    staff = (read_db_table(spark, employees, table, properties=properties) if employees.startswith("jdbc:")
             else spark.read.parquet(employees))
    write_parquet(S.reconcile_records(staff, parsed.accepted), output)
    return {"output": output}


def follow_history(spark: SparkSession, tables: str, output: str) -> dict:
    """Every follow as periods, as Parquet."""
    write_parquet(follow_periods(read_table(spark, tables, "follow_changes")), output)
    return {"output": output}


def win_rate_breaks(spark: SparkSession, tables: str, output: str, quarantine: str | None = None) -> dict:
    """Each hero's greatest change of win rate, as Parquet."""
    parsed = GM.parse_game_lines(read_table(spark, tables, "game_lines"))
    _quarantine(parsed, quarantine)
    write_parquet(GM.win_rate_breaks(parsed.accepted), output)
    return {"output": output}


def file_keywords(spark: SparkSession, tables: str, output: str) -> dict:
    """``output/counts`` as ``word<TAB>file---n`` lines, and ``output/keywords`` ranked from them."""
    saved, ranked = f"{output.rstrip('/')}/counts", f"{output.rstrip('/')}/keywords"
    word_file_counts(spark, tables, saved)
    write_parquet(C.file_keywords(read_word_counts(spark, saved)), ranked)
    return {"counts": saved, "keywords": ranked}


def access_log_archive(spark: SparkSession, tables: str, output: str, files_per_day: int = 1) -> dict:
    """Add the access log to the archive at ``output``: a folder per UTC day of request.

    Every record is stored once, unchanged. Only days that the delivery has
    records for are read and written again, each as at most ``files_per_day``
    files; archiving a delivery twice changes nothing. A failed run leaves
    the archive as it was; if it was lost while moving days into place, the
    next run first takes its moves back.
    """
    archive = output.rstrip("/")
    undo_unfinished(spark, archive)
    log = read_table(spark, tables, "access_log").withColumn("day", utc_day("logged_at"))
    place = spark._jvm.org.apache.hadoop.fs.Path
    files = place(archive).getFileSystem(spark._jsc.hadoopConfiguration())
    days = [f"{archive}/day={r.day}" for r in log.select("day").distinct().collect()]
    old = [d for d in days if files.exists(place(d))]
    if old:
        log = log.unionByName(spark.read.option("basePath", archive).parquet(*old))
    part = F.pmod(F.xxhash64("entry_id"), F.lit(files_per_day))
    kept = replace_partitions(log.dropDuplicates(["entry_id"]).repartition("day", part), archive, "day")
    return {"output": output, "days": len(days), "replaced": kept}


def daily_client_summaries(spark: SparkSession, tables: str, output: str, quarantine: str | None = None) -> dict:
    """Add the access log to the daily summaries of clients stored at ``output``.

    The table has one row per day, whose size does not grow with its requests.
    Late records and repeated deliveries are merged into the days they belong
    to. The table replaced stays beside it, under the name returned.
    """
    parsed = L.parse_access_log(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    summaries = daily_summaries(parsed.accepted)
    place = spark._jvm.org.apache.hadoop.fs.Path(output)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        summaries = merged_summaries(summaries.unionByName(spark.read.parquet(output)))
    return {"output": output, "previous": replace_table(summaries.coalesce(1), output)}


def clients_in_period(spark: SparkSession, summaries: str, output: str, first_day: str, last_day: str) -> dict:
    """Distinct clients from ``first_day`` to ``last_day``, as Parquet, from the stored summaries alone."""
    period = spark.range(1).select(F.lit(first_day).cast("date").alias("first_day"),
                                   F.lit(last_day).cast("date").alias("last_day"))
    write_parquet(clients_in_periods(spark.read.parquet(summaries), period), output)
    return {"output": output}


def follow_graph_store(spark: SparkSession, tables: str, output: str, quarantine: str | None = None) -> dict:
    """Store the cleaned follow graph at ``output``, in the place of an earlier one.

    ``plans.graph`` runs its rank and its hops on the stored graph too.
    """
    edges = GR.simple_edges(GR.follow_edges(_follow(spark, tables, quarantine)))
    return {"output": output, "previous": write_graph(edges, output)}


def frequent_action_paths(spark: SparkSession, tables: str, output: str, quarantine: str | None = None,
                          min_share: float = 0.01) -> dict:
    """Sequences of actions that at least ``min_share`` of the sessions contain, as Parquet."""
    parsed = L.parse_access_log(read_table(spark, tables, "access_log"))
    _quarantine(parsed, quarantine)
    write_parquet(frequent_paths(parsed.accepted, min_share), output)
    return {"output": output}
