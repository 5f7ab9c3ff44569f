"""Mix sources to target weights with Efraimidis-Spirakis sampling, using built-in Spark functions.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled without
replacement: every document gets an exponential key divided by its quality, and the smallest keys are
selected. Each source's sampling plan is therefore just a few numbers, and applying it shuffles no text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    regexp_substr,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetmeter.operators.lookup import Lookup
from fleetmeter.operators.ordering import add_preceding_sum
from fleetmeter.workspace import working_table

MIN_QUALITY = 1e-6

# Wrapping the join key in a struct makes it null-safe, so a null source is handled like any other.
_SOURCE_KEY_EXPR = "struct(source) AS origin"
_FULL_COPIES_EXPR = (
    "epochs + if(key < last_key OR (key = last_key AND last_share = 1), 1, 0)"
)
_PARTIAL_COPY_EXPR = "if(key = last_key AND last_share < 1, last_share, 0)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters or whitespace, or null for null or empty text."""
    return 1 - try_divide(length(regexp_replace(text, r"[\p{L}\s]+", "")), length(text))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from the repeating `cycle`, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed", "1 AS one")
    )
    ranked = add_preceding_sum(sources, [], ["unnamed", "source"], "one", "rank")
    return ranked.select(
        "source", lit(list(cycle))[col("rank") % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many times each document is included."""

    source_documents: DataFrame
    key: Column
    keyed: DataFrame
    quotas: Lookup
    whole: bool

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, `taken`, `source` and full `copies`."""
        with_copies = self.quotas.attach(self.keyed, ["origin"]).withColumn(
            "copies", expr(_FULL_COPIES_EXPR)
        )
        sampled_size = (
            f"size * copies + bigint(round(size * {_PARTIAL_COPY_EXPR})) AS taken"
        )
        return with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "origin.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with all input columns. Partial copies keep only their leading words."""
        rows = self.source_documents.select(
            expr(_SOURCE_KEY_EXPR), self.key.alias("key"), struct("*").alias("document")
        )
        fractions = expr(
            f"explode(array_append(array_repeat(1D, int({_FULL_COPIES_EXPR})), {_PARTIAL_COPY_EXPR})) AS share"
        )
        sampled = (
            self.quotas.attach(rows, ["origin"])
            .select("document", fractions)
            .filter("share > 0")
        )
        if self.whole:
            return sampled.select("document.*")
        text = col("document.text")
        is_partial = col("share") < 1
        num_words = F.round(word_count(text) * col("share")).cast("long")
        prefix = regexp_substr(
            text, concat(lit(r"\A(?:\s*+\S++){"), num_words, lit("}+"))
        )
        truncated = col("document").withField(
            "text", when(is_partial, prefix).otherwise(text)
        )
        return (
            sampled.filter(~is_partial | (num_words > 0))
            .select(truncated.alias("document"))
            .select("document.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    whole: bool = False,
) -> Mixture:
    """Allocate `budget_share` of the total size of `documents` (`doc_id`, `text`, `source`) across the sources.

    `weights` has a `weight` per `source`. Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources by weight. `size` and `quality` must be deterministic expressions
    and default to the text's `word_count` and `prose_ratio`. The document that crosses a source's target is
    truncated, regardless of its length. With `whole` it is either included in full or dropped, so the source misses
    its target by at most half a document. The result does not depend on partitioning.

    A null source is handled like any other, and sources without a positive weight are not sampled. Null sizes count
    as 0, and documents with null or non-positive quality are sampled last. Rows with a null id are still counted.
    Rows with equal keys, such as duplicates, are sampled equally often. Other columns pass through
    unchanged regardless of their names, and empty input gives empty output.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    quality = (
        prose_ratio(col("text"))
        if quality is None
        else nanvl(quality.cast("double"), lit(0.0))
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    key = -log(uniform) / greatest(quality, lit(MIN_QUALITY))
    keyed = working_table(
        documents.select(
            "doc_id", expr(_SOURCE_KEY_EXPR), size.alias("size"), key.alias("key")
        ),
        "keys",
    )

    source_sizes = keyed.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(expr(_SOURCE_KEY_EXPR))
        .agg(expr("double(max(weight)) AS weight"))
    )
    sources = working_table(
        source_sizes.join(source_weights, "origin", "left").fillna(0, ["weight"]),
        "sources",
    )
    targets = _allocate_targets(sources, budget_share, max_epochs).selectExpr(
        "origin",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )

    key_sizes = keyed.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    cumulative = add_preceding_sum(key_sizes, ["origin"], ["key"], "size", "before")
    remainders = Lookup.measure(
        targets.selectExpr("origin", "target - epochs * source_size AS rest")
    )
    sampled = remainders.attach(cumulative, ["origin"]).filter(
        "before + size / 2 < rest" if whole else "before < rest"
    )
    share = "1D" if whole else "least(try_divide(rest - before, size), 1D)"
    cutoffs = sampled.groupBy("origin").agg(
        expr("max(key) AS last_key"), expr(f"max_by({share}, key) AS last_share")
    )
    return Mixture(
        documents,
        key,
        keyed,
        Lookup.measure(targets.join(cutoffs, "origin", "left")),
        whole,
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    max_size = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > max_size
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, max_size))
        level = next_level
