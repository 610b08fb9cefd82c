"""What each of several filters removes, in every order they could run in.

The filters span a lattice of states: the sets of filters already applied. An edge
adds one filter, and each order of all filters is a path along the edges from the
empty to the full set. Counting paths forward gives the orders that reach a state,
counting them backward those that leave it; their product over an edge is the number
of orders that take it. Documents are counted once, by the set of filters that they
fail. The counts give each edge's removals, the edges' removals times their orders give
each filter's Shapley sum, and every step of every order is read from its edge.

Only one row for each part and set of failed filters remains after the first
aggregate, so no part, however large, meets in one task. A rule that is null for a
document counts as passed. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxtally.llm.staging import stage

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of n filters (as bits), the orders that reach it and those that lead on from it."""
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for k in range(n):
            if not state >> k & 1:
                reach[state | 1 << k] += reach[state]
    for state in range(full, -1, -1):
        for k in range(n):
            if state >> k & 1:
                leave[state & ~(1 << k)] += leave[state]
    return reach, leave


def flag_copies(documents: DataFrame, digest: str, doc_id: str = "doc_id", name: str = "is_copy") -> DataFrame:
    """Say of each row whether a row with a smaller id has the same ``digest``.

    Only the least id of each digest is sought again, by id, so a text that a third of
    all rows share costs no task more than others. Rows without an id are no copies.
    """
    first = documents.groupBy(digest).agg(F.min(doc_id).alias("_first"))
    first = first.select(F.col("_first").alias(doc_id), digest, F.lit(True).alias("_is_first"))
    return documents.join(first, [doc_id, digest], "left").withColumn(name, F.col("_is_first").isNull() & F.col(doc_id).isNotNull()).drop("_is_first")


def text_rules(text: Column) -> dict[str, Column]:
    """Four rules on a text alone, true where it fails: short, repetitive, many capitals, holds symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(documents: DataFrame, rules: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """A row for each part, order of the rules (named by one letter each) and step.

    ``rules`` are true for documents that fail them. Of the documents of a part, counts
    what is kept after the step, removed by it, fails its filter but was removed before
    (redundant), fails no other filter (unique_fails), and is removed though ``good``, or
    being ``toxic``. ``shapley`` sums the filter's removals over all orders.
    """
    names = list(rules)
    failed = sum((F.when(rule, F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(rules.values())), F.lit(0))
    one = lambda flag: F.sum(F.coalesce(flag, F.lit(False)).cast("long"))
    groups = documents.groupBy(part.alias("part"), failed.alias("failed")).agg(F.count("*").alias("n"), one(good).alias("good"), one(toxic).alias("toxic"))

    reach, leave = path_counts(len(names))
    edges = [(state, k) for state in range(len(reach)) for k in range(len(names)) if not state >> k & 1]
    # What becomes of documents with each set of failures on each edge.
    fates = [
        (mask, state, k, not mask & (state | 1 << k), not mask & state and bool(mask >> k & 1), bool(mask & state and mask >> k & 1), mask == 1 << k)
        for mask in range(len(reach)) for state, k in edges
    ]
    spark = documents.sparkSession
    fates = spark.createDataFrame(fates, "failed int, state int, filter int, keeps boolean, removes boolean, late boolean, alone boolean")
    of = lambda flag, count: F.sum(F.when(F.col(flag), F.col(count)).otherwise(0))
    counts = zip(_COUNTS, (of("keeps", "n"), of("removes", "n"), of("late", "n"), of("alone", "n"), of("removes", "good"), of("removes", "toxic")), strict=True)
    edge_counts = groups.join(F.broadcast(fates), "failed").groupBy("part", "state", "filter").agg(*[c.alias(name) for name, c in counts])

    weights = spark.createDataFrame([(s, k, reach[s] * leave[s | 1 << k]) for s, k in edges], "state int, filter int, orders long")
    shapley = edge_counts.join(F.broadcast(weights), ["state", "filter"]).groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))

    steps = [
        ("".join(names[k] for k in order), at + 1, sum(1 << k for k in order[:at]), k)
        for order in permutations(range(len(names))) for at, k in enumerate(order)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (
        edge_counts.join(shapley, ["part", "filter"])
        .join(F.broadcast(steps), ["state", "filter"])
        .select("part", "filter_order", "step", *_COUNTS, "shapley")
    )


def audit_text_filters(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``audit_filters`` for the text rules A to D and E, an exact copy of a document with a smaller id.

    Null texts count as empty, a null part as the empty string. ``labels`` has ``quality`` and
    ``toxic`` (0 or 1) for some ids; where an id has several rows, one mark is enough.
    """
    # An own name keeps the text apart from other columns; only short rows are written and shuffled.
    whole = F.coalesce(F.col(text), F.lit(""))
    rules = [rule.alias(name) for name, rule in text_rules(whole).items()]
    short = documents.select(F.col(doc_id).alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.sha2(whole, 256).alias("digest"), *rules)
    short = flag_copies(stage(short, "filter-rules"), "digest", "id", "E")
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = short.join(marks, "id", "left")
    return audit_filters(rows, {name: F.col(name) for name in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic"))
