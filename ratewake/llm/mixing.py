"""Mix sources to target weights using weighted sampling without replacement.

A source's target is first filled with full epochs. For the remainder, each document gets an
exponentially distributed sampling key divided by its quality (Efraimidis and Spirakis, 2006), and
documents are selected in key order until their cumulative size reaches the remaining budget.

To avoid sorting an entire source, sizes are aggregated into narrow bands of keys, the bands are
prefix-summed, and only the band where the budget is exhausted is sorted. This gives one cutoff
key per source, so the documents themselves are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.llm.documents import (
    doc_key,
    unique_column_name,
    doc_id_from_key,
    text_or_empty,
    words,
)
from ratewake.operators.series import with_global_rank
from ratewake.session import broadcast_if_small, checkpoint

MIN_QUALITY = 1e-9
# Bands per doubling of the sampling key. The largest band holds about 1/4000 of a source.
_BANDS_PER_OCTAVE = 1024


def assign_sampling_keys(
    docs: DataFrame, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return each ``row`` with its ``doc_key``, source (``pool``), ``size`` and sampling ``key``.

    ``quality`` defaults to lexical diversity, the log of the distinct word count over the log of the
    total word count, which is low for repetitive text. Quality that is null, NaN or below
    ``MIN_QUALITY`` is set to that minimum. Keys depend only on id, text, quality and ``seed``.
    """
    words_col = unique_column_name(docs, "words")
    n_words = F.size(words_col).cast("long")
    if quality is None:
        quality = F.try_divide(
            F.log1p(F.size(F.array_distinct(words_col))), F.log1p(n_words)
        )
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_key()), 12) + 0.5
    ) / 2**52
    return docs.withColumn(words_col, words(text_or_empty())).select(
        F.struct("*").dropFields(words_col).alias("row"),
        doc_key().alias("doc_key"),
        _source_join_key().alias("pool"),
        n_words.alias("size"),
        (-F.log(uniform) / weight).alias("key"),
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sort_cols = ["unnamed", "source"]
    sources = docs.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    partitioned = checkpoint(
        sources.repartitionByRange(*sort_cols).withColumn(
            "part", F.spark_partition_id()
        )
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("position") - 1) % len(weight_cycle)
    ]
    return with_global_rank(partitioned, ["part"], sort_cols).select(
        "source", weight.alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mixture.

    A budget of ``share`` times the corpus word count is split across sources by their ``weight`` in
    ``weights``; see ``compute_source_targets``. Returns ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and ``taken`` (sampled words). A source's sampled word
    count is within half a document of its target. ``quality`` and ``seed`` are passed to
    ``assign_sampling_keys``, and the result is deterministic.

    Null is treated as its own source. Null or blank text has size 0 and is never sampled. Ids may
    be null. Rows with the same id, text and quality share a key and are sampled together, as one
    document of their combined size. Empty input produces empty output.
    """
    keyed_docs = checkpoint(assign_sampling_keys(docs, quality, seed).drop("row"))
    return _with_copies(
        keyed_docs, _compute_quotas(keyed_docs, weights, share, max_epochs)
    ).select(
        doc_id_from_key(),
        "pool.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def sample_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per copy assigned by ``plan_mixture``, numbered by ``epoch``.

    Sampling keys are recomputed, which is cheaper than joining the texts to a plan. An existing
    ``epoch`` column is overwritten, and other columns are preserved.
    """
    keyed_docs = assign_sampling_keys(docs, quality, seed)
    quotas = _compute_quotas(
        checkpoint(keyed_docs.select("pool", "size", "key")), weights, share, max_epochs
    )
    epochs = F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
    )
    return (
        _with_copies(keyed_docs, quotas)
        .select("row", F.explode(epochs).alias("epoch"))
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


def compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` in words.

    Targets are proportional to the weights and capped at ``max_epochs`` times the source size. The
    excess is redistributed until no target exceeds its cap. Multiple weights for a source are
    summed. A source with a missing, null or non-positive weight gets a target of zero.
    """
    source_sizes = keyed_docs.groupBy("pool").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key().alias("pool")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(source_sizes.join(source_weights, "pool", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raising the words per unit of weight caps more sources, whose excess raises it again.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        words_per_weight_expr = F.try_divide(
            remaining_words, F.sum(F.when(~is_capped, weight))
        )
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), words_per_weight_expr
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            break
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped
    return sources.select(
        "pool", "source_size", F.least(cap, weight * words_per_weight).alias("target")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _compute_quotas(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Express each source's target as full ``epochs`` plus a ``cut_off`` key for the partial epoch."""
    budgets = checkpoint(
        compute_source_targets(keyed_docs, weights, share, max_epochs)
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    return broadcast_if_small(
        budgets.join(_compute_cutoff_keys(keyed_docs, budgets), "pool", "left")
    )


def _with_copies(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("key") <= F.col("cut_off"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return keyed_docs.join(quotas, "pool").withColumn("copies", copies)


def _compute_cutoff_keys(keyed_docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's largest key whose documents fit at least halfway in the remaining budget."""
    band = F.floor(F.log2(F.greatest("key", F.lit(1e-300))) * _BANDS_PER_OCTAVE)
    banded_docs = keyed_docs.filter(F.col("size") > 0).withColumn("band", band)
    size = F.col("size")
    remaining_budget = F.col("rest")

    def sum_preceding_sizes(sort_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("pool").orderBy(sort_col)) - size

    cutoff_bands = (
        banded_docs.groupBy("pool", "band")
        .agg(F.sum("size").alias("size"), F.max("key").alias("top"))
        .join(budgets.select("pool", "rest"), "pool")
        .withColumns(
            {
                "rest": remaining_budget - sum_preceding_sizes("band"),
                "below": F.lag("top").over(Window.partitionBy("pool").orderBy("band")),
            }
        )
        .filter((remaining_budget > 0) & (remaining_budget <= size))
        .drop("size", "top")
    )
    return (
        banded_docs.join(broadcast_if_small(cutoff_bands), ["pool", "band"])
        .groupBy("pool", "rest", "below", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", sum_preceding_sizes("key") + size / 2 <= remaining_budget)
        .groupBy("pool")
        .agg(
            F.max(F.when(F.col("fits"), F.col("key")).otherwise(F.col("below"))).alias(
                "cut_off"
            )
        )
    )
