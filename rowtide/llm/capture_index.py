"""Merge the sorted capture runs of many archives into one index, ordered by URL and time.

Spark range-partitions the keys about evenly, giving each task a slice of every run. The sort key
ends with the record's file and offset, so even one URL's captures can span many partitions. Each
task does a k-way merge with a loser tree, at one comparison per tree level for each capture.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.workers import map_rows

# Each run is sorted by these columns. ``rank`` is the page id, with nulls sorted last.
SORT_KEY = ("url_key", "date", "rank", "file", "offset")
RUNS_SCHEMA = """url_key string, date string, rank long, file string, offset long, length long,
    page_id long"""

# Captures a URL's host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """A URL in a form that sorts a site's pages together, such as ``com,example)/a?x=1&y=2``.

    Case, scheme, user, ``www.``, default port and fragment are dropped, the host is reversed and
    the parameters are sorted. A null URL is read as empty.
    """
    normalized_url = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def merge_runs(runs: DataFrame, captures_per_partition: int) -> DataFrame:
    """Merge all captures, globally ordered by ``part`` (partition id) and ``place`` (row index)."""
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(runs.count() / captures_per_partition))
    partitioned_df = runs.repartitionByRange(
        num_partitions, *SORT_KEY
    ).sortWithinPartitions("file", "place_in_run")
    return map_rows(
        partitioned_df.drop("place_in_run"),
        _merge_range,
        f"part int, place long, {RUNS_SCHEMA}",
    )


def _merge_range(captures: Iterator[tuple]) -> Iterator[tuple]:
    runs = [
        list(run) for _, run in groupby(captures, itemgetter(SORT_KEY.index("file")))
    ]
    partition_id = TaskContext.get().partitionId()
    for position, capture in enumerate(loser_tree_merge(runs)):
        yield partition_id, position, *capture


def loser_tree_merge(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Yield the items of sorted runs in order, breaking ties in favor of the earlier run.

    Each internal node of the tournament tree stores the losing run. When the winning run advances,
    only its path to the root is recomputed (Knuth, The Art of Computer Programming, 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def advance(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return item is None, item, run_index

    winners = [None] * num_runs + [advance(run_index) for run_index in range(num_runs)]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_index = winners[1] if num_runs else (True, None, 0)
    while not is_exhausted:
        yield item
        winner = advance(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, item, run_index = winner
