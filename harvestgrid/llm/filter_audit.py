"""How document filters interact: what each removes alone, in any order, and on average.

Every document falls into one of 2^n classes by the set of filters that it
fails, so one aggregate of class counts holds all that any order of the filters
can show. From it follows, for each coalition of filters, how many documents it
removes. Coalition differences give the steps of an order. The potential of the
removal game, computed recursively over the coalitions, gives each filter's fair
share (Shapley value): the grand potential less the potential without it.
"""

from __future__ import annotations

import functools
import operator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.stages import free_name

WORD_GAP = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on the text alone, by letter; true where a document fails.

    A: fewer than 100 words. B: under 80 % of its words are distinct. C: over
    10 % of its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    n_words = F.size(words)
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n_words,
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def with_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, and the columns ``A`` to ``E``:
    whether they fail that filter. E: the text is identical to that of a smaller
    id. A null text is an empty one, and a null id counts as larger than any.
    Own columns of these names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest, place, first = (free_name(docs, c) for c in ("digest", "place", "first"))
    own = [F.col(c) for c in docs.columns if c != text_col and c.upper() not in "ABCDE"]
    rows = docs.select(*own, *[c.alias(k) for k, c in text_failures(text).items()], F.sha2(text, 256).alias(digest),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias(place))
    firsts = rows.groupBy(digest).agg(F.min(place).alias(place)).withColumn(first, F.lit(True))
    # Joined by text and id, so that a text with very many copies is spread over all tasks.
    return rows.join(firsts, [digest, place], "left").withColumn("E", F.col(first).isNull()).drop(digest, place, first)


def class_counts(docs: DataFrame, filters: str, part: Column, losses: dict[str, Column]) -> DataFrame:
    """Documents of each ``part`` and ``failed`` set (bit i: fails filter i), and
    how many of them each condition in ``losses`` holds for."""
    failed = functools.reduce(operator.add, [F.col(f).cast("int") * 2**i for i, f in enumerate(filters)])
    return docs.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("docs"), *[F.count_if(c).alias(name) for name, c in losses.items()])


def removal_games(classes: DataFrame, filters: str, losses: list[str]) -> DataFrame:
    """For each part, its documents ``total`` and an array for ``docs`` and each
    of ``losses``: how many every coalition removes, by the coalition's bits."""
    coalitions = classes.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = coalitions.groupBy("part", "coalition").agg(
        F.sum("docs").alias("total"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ["docs", *losses]])
    return removed.groupBy("part").agg(F.max("total").alias("total"), *[
        F.sort_array(F.collect_list(F.struct("coalition", c)))[c].alias(c)
        for c in ["docs", *losses]])


def potentials(game: Column, n_filters: int) -> Column:
    """The potential of each coalition, times ``n_filters!`` so that it is whole.

    It is the coalition's worth plus the potentials of all coalitions with one
    filter fewer, over its size. Those have smaller bits, so one pass in order
    of the bits has them ready."""
    def extend(done: Column, coalition: Column) -> Column:
        fewer = [F.when(coalition.bitwiseAND(F.lit(2**i)) != 0, F.get(done, coalition - 2**i)).otherwise(0) for i in range(n_filters)]
        worth = F.get(game, coalition) * factorial(n_filters) + functools.reduce(operator.add, fewer)
        return F.concat(done, F.array(F.call_function("div", worth, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2**n_filters - 1)), F.array(F.lit(0).cast("long")), extend)


def audit(docs: DataFrame, filters: str, part: Column, losses: dict[str, Column]) -> DataFrame:
    """Apply the ``filters`` (boolean columns of ``docs`` with names of one
    letter, true where a document fails) in every order and count each step.

    Returns a row for each part, ``filter_order`` and ``step`` (from 1): the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed before), ``unique_fails`` (failing its filter only),
    one column for each of ``losses`` (removed by the step, where the condition
    holds), and ``shapley``: the documents its filter removes, summed over all
    orders. Its mean over the orders is the filter's fair share. An empty table
    gives no rows.
    """
    n, every = len(filters), 2 ** len(filters) - 1
    games = removal_games(class_counts(docs, filters, part, losses), filters, list(losses))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = (games.withColumn("potential", potentials(F.col("docs"), n))
             .withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    position = [F.instr("filter_order", f) for f in filters]
    bits = {name: functools.reduce(operator.add, [F.when(rule(p), 2**i).otherwise(0) for i, p in enumerate(position)])
            for name, rule in {"before": lambda p: p < F.col("step"), "own": lambda p: p == F.col("step")}.items()}
    steps = steps.withColumns(bits).withColumn("after", F.col("before") + F.col("own"))

    def worth(game: str, coalition: Column | str) -> Column:
        return F.get(F.col(game), F.col(coalition) if isinstance(coalition, str) else coalition)

    others = F.lit(every) - F.col("own")
    removed = worth("docs", "after") - worth("docs", "before")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - worth("docs", "after")).alias("kept"), removed.alias("removed"),
        (worth("docs", "own") - removed).alias("redundant"),
        (worth("docs", F.lit(every)) - worth("docs", others)).alias("unique_fails"),
        *[(worth(c, "after") - worth(c, "before")).alias(c) for c in losses],
        (worth("potential", F.lit(every)) - worth("potential", others)).alias("shapley"))
