"""Mix sources to target weights using capped water-filling and only built-in Spark functions.

The sampling plan has one row per source, giving the number of times its documents are repeated and
the seeded sampling hashes (`draw`) that get one extra copy. Document text is therefore never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from balancete.llm.documents import doc_id, text_or_empty, word_count
from balancete.operators.keyed import top_n_per_key
from balancete.operators.ordering import with_row_number
from balancete.operators.skew import skew_join
from balancete.session import materialize, materialize_observed
from balancete.sizes import repartition_if_small

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Bucket each source by the leading bits of the sampling hash to avoid skew from large sources.
_BUCKET_BITS = 12

# Number of candidate documents to try when the next one does not fit in the fractional epoch.
_MAX_FILLER_CANDIDATES = 64


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles `weights` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "rank", first=0)
        weight = lit([float(value) for value in weights])[col("rank") % len(weights)]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration. `budget` is the output size as a fraction of the corpus word count."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget cannot be negative, and max_epochs must be positive"
            )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("group")


def _sampling_hash(mixture: Mixture) -> Column:
    return xxhash64(lit(mixture.seed), doc_id(), text_or_empty()).alias("draw")


def _compute_document_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    return materialize(
        texts.select(doc_id(), _source_key(), _sampling_hash(mixture), size)
    )


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Solve for words per unit of weight by iteratively redistributing capped sources' excess."""
    weight = col("weight")
    rate = 0.0
    prev_uncapped = None
    while True:
        is_uncapped = weight * rate < cap
        totals = sources.filter(weight > 0).agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, weight)),
            F.sum(when(~is_uncapped, cap)),
        )
        num_uncapped, uncapped_weight, capped_words = totals.first()
        if num_uncapped in (0, prev_uncapped):
            return rate
        rate = max(rate, (budget - (capped_words or 0)) / uncapped_weight)
        prev_uncapped = num_uncapped


def _compute_source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    totals = materialize(
        sizes.groupBy("group.source").agg(F.sum("size").alias("source_size"))
    )
    sources, metrics = materialize_observed(
        mixture.weights(totals), words=F.sum("source_size")
    )
    cap = col("source_size") * float(mixture.max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources, mixture.budget * (metrics["words"] or 0), cap
    )
    target = least(greatest("weight", lit(0.0)) * words_per_weight, cap)
    epochs = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        _source_key(), "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_cutoffs(
    sizes_by_hash: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add the fractional epoch's inclusive hash cutoff (`last_draw`) and unfilled words (`gap`).

    Buckets that fit entirely within the epoch are handled using their totals. Only the documents in
    the boundary bucket are sorted.
    """

    def preceding_words(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("group").orderBy(order_by)) - col(
            "size"
        )

    bucketed = sizes_by_hash.withColumn("slice", shiftright("draw", 64 - _BUCKET_BITS))
    remainder = col("target") - floor("epochs") * col("source_size")
    buckets = (
        bucketed.groupBy("group", "slice")
        .agg(F.sum("size").alias("size"), F.max("draw").alias("draw"))
        .join(targets, "group")
        .withColumn("room", remainder - preceding_words("slice"))
        .filter(col("room") > 0)
    )
    boundary_buckets = buckets.filter(col("room") < col("size")).select(
        "group", "slice", "room"
    )
    boundary_rows = bucketed.join(boundary_buckets, ["group", "slice"]).withColumn(
        "room", col("room") - preceding_words("draw")
    )
    cutoffs = (
        buckets.unionByName(boundary_rows, allowMissingColumns=True)
        .filter(col("room") >= col("size"))
        .groupBy("group")
        .agg(
            F.max("draw").alias("last_draw"),
            F.min(col("room") - col("size")).alias("gap"),
        )
    )
    return targets.join(cutoffs, "group", "left").withColumn(
        "gap", coalesce("gap", remainder)
    )


def _select_fillers(candidates: Column, gap: Column) -> Column:
    """Greedily select candidates that fit in `gap` and return their sampling hashes.

    The shortest unselected candidate is also included if it brings the total closer to the target.
    """

    def remaining_gap(selected: Column) -> Column:
        return aggregate(selected, gap, lambda acc, doc: acc - doc["size"])

    def append_if_fits(acc: Column, doc: Column) -> Column:
        return when(
            doc["size"] <= remaining_gap(acc), array_append(acc, doc)
        ).otherwise(acc)

    def append_shortest_if_closer(selected: Column) -> Column:
        unselected = array_except(candidates, selected)
        shortest = array_min(
            transform(unselected, lambda doc: array(doc["size"], doc["draw"]))
        )
        with_shortest = array_append(selected["draw"], shortest[1])
        return when(shortest[0] < 2 * remaining_gap(selected), with_shortest).otherwise(
            selected["draw"]
        )

    empty_array = array().cast("array<struct<draw: long, size: long>>")
    return aggregate(candidates, empty_array, append_if_fits, append_shortest_if_closer)


def _build_sampling_plan(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's target and sampled hashes: those up to `last_draw` or in `fillers`."""
    sizes_by_hash = materialize(
        sizes.groupBy("group", "draw").agg(F.sum("size").alias("size"))
    )
    cutoffs = materialize(
        _compute_sampling_cutoffs(
            sizes_by_hash, _compute_source_targets(sizes, mixture)
        )
    )
    above_cutoff = skew_join(
        sizes_by_hash, cutoffs.select("group", "last_draw"), ["group"]
    ).filter(
        (col("size") > 0) & (isnull("last_draw") | (col("draw") > col("last_draw")))
    )
    candidates = (
        top_n_per_key(above_cutoff, ["group"], ["draw"], _MAX_FILLER_CANDIDATES)
        .groupBy("group")
        .agg(sort_array(collect_list(struct("draw", "size"))).alias("fillers"))
    )
    fillers = _select_fillers(col("fillers"), col("gap"))
    return materialize(
        cutoffs.join(candidates, "group", "left").withColumn("fillers", fillers)
    )


def _with_copies(df: DataFrame, sizes: DataFrame, mixture: Mixture) -> DataFrame:
    sampling_hash = col("draw")
    is_sampled = (sampling_hash <= col("last_draw")) | array_contains(
        "fillers", sampling_hash
    )
    planned = skew_join(
        df, _build_sampling_plan(sizes, mixture), ["group"], keys_like=sizes
    )
    return planned.withColumn(
        "copies", floor("epochs") + when(is_sampled, 1).otherwise(0)
    )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `size` in words, its source's `target`, and its number of `copies`.

    The budget is allocated to sources by weight. Each source is capped at `max_epochs` and its
    excess is redistributed to the others; if all are capped, the mixture stays under budget. Each
    document is repeated once per full epoch of its source, and a seeded sample fills the fractional
    epoch, so the words `taken` from a source are within half a document of its target.

    Null is treated as a separate source. Sources with no words or a non-positive weight get no
    copies. Duplicate rows all count towards the sizes and are sampled together as one larger
    document. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    sizes = _compute_document_sizes(docs, mixture)
    output_words = (col("copies") * col("size")).alias("taken")
    return _with_copies(sizes, sizes, mixture).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        output_words,
        "copies",
        "group.source",
        "epochs",
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row, unchanged, repeated by the number of `copies` from `plan_mixture`."""
    keyed_docs = docs.select(
        _source_key(), _sampling_hash(mixture), struct("*").alias("row")
    )
    planned = _with_copies(keyed_docs, _compute_document_sizes(docs, mixture), mixture)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return planned.select("row", exploded_copies).select("row.*")
