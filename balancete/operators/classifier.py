"""A naive Bayes text classifier that stores its model in DataFrames.

Training uses aggregations and prediction uses joins. Unlike a dense term-by-label matrix, the
model never has to fit on one machine, even with thousands of labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    substring,
    transform,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column
from balancete.functions.numbers import ratio
from balancete.functions.text import words
from balancete.operators.skew import skew_join
from balancete.session import materialize, materialize_observed, run_concurrently
from balancete.sizes import repartition_if_small

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

SMOOTHING = 0.3
STEM_LENGTH = 4


def extract_terms(text: ColumnOrName) -> Column:
    """Return the distinct non-numeric tokens, plus their prefix stems to match abbreviations."""
    tokens = F.filter(words(text), lambda word: word.rlike("[A-Z]"))
    with_stems = transform(
        tokens,
        lambda word: array(word, concat(substring(word, 1, STEM_LENGTH), lit("*"))),
    )
    return array_distinct(flatten(with_stems))


def holdout_subset(hex_digest: ColumnOrName, label: ColumnOrName) -> Column:
    """Deterministically hold out a quarter of the labelled rows by the last digit of their hash."""
    return (
        when(as_column(label).isNull(), UNLABELLED)
        .when(as_column(hex_digest).rlike(r"[0-3]\z"), TEST)
        .otherwise(TRAIN)
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e6, so sums do not depend on row order."""
    return (log(value) * 1e6).cast("bigint")


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: term weights, label statistics and a fallback for texts with no known term."""

    weights: DataFrame
    labels: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        """Fit the model on rows with `terms` and `label` columns."""
        occurrences = examples.select(explode("terms").alias("term"), "label")
        counts = occurrences.groupBy("term", "label").count()
        label_rank = row_number().over(Window.partitionBy("term").orderBy("label"))
        ranked_counts = counts.withColumn("place", label_rank)
        label_counts = examples.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("terms")).alias("term_uses")
        )
        majority_label = F.min(struct(-col("examples"), "label")).label
        (terms, vocab_stats), (labels, label_stats) = run_concurrently(
            examples.sparkSession,
            lambda: materialize_observed(
                ranked_counts, size=count_if(col("place") == 1)
            ),
            lambda: materialize_observed(label_counts, label=majority_label),
        )
        labels = labels.select(
            "label",
            _fixed_point_log(col("examples")).alias("prior"),
            _fixed_point_log(col("term_uses") + vocab_stats["size"] * SMOOTHING).alias(
                "term_cost"
            ),
        )
        weight = _fixed_point_log(1 + col("count") / SMOOTHING)
        weights = (
            skew_join(terms, labels, ["label"])
            .withColumn("weight", weight)
            .drop("count")
        )
        return cls(materialize(weights), labels, label_stats["label"])

    def predict(self, texts: DataFrame, key: str) -> DataFrame:
        """Add a `predicted` column to rows with `terms` and a unique `key`."""
        terms = repartition_if_small(texts, key).select(
            key, explode("terms").alias("term")
        )
        label_scores = (
            skew_join(terms, self.weights, ["term"])
            .groupBy(key, "label", "prior", "term_cost")
            .agg(
                F.sum("weight").alias("weight"),
                count_if(col("place") == 1).alias("led"),
            )
        )
        # Each known term has exactly one label ranked first, so this counts each term once.
        known_term_count = F.sum("led").over(Window.partitionBy(key))
        base_cost = col("known_terms") * col("term_cost") - col("prior")

        def min_cost_label(cost: Column) -> Column:
            return F.min(struct(cost.alias("price"), "label"))

        best_matches, metrics = materialize_observed(
            label_scores.withColumn("known_terms", known_term_count)
            .groupBy(key, "known_terms")
            .agg(min_cost_label(base_cost - col("weight")).alias("supported")),
            lengths=collect_set("known_terms"),
        )
        # A label that shares no terms with a text can still score best. Its cost depends on the
        # text only through the number of known terms.
        lengths = lit(list(metrics["lengths"])).cast("array<bigint>")
        best_baselines = (
            self.labels.withColumn("known_terms", explode(lengths))
            .groupBy("known_terms")
            .agg(min_cost_label(base_cost).alias("unsupported"))
        )
        predictions = skew_join(best_matches, best_baselines, ["known_terms"]).select(
            key, least("supported", "unsupported").label.alias("predicted")
        )
        predicted = coalesce("predicted", lit(self.commonest_label))
        return texts.join(predictions, key, "left").withColumn("predicted", predicted)


def fit_predict(texts: DataFrame, text_col: str) -> DataFrame:
    """Fit on `text_col` and `label` of the 'train' `subset`, then add `predicted` to every row."""
    prepared = materialize(
        texts.withColumns(
            {"terms": extract_terms(text_col), "_row": monotonically_increasing_id()}
        )
    )
    model = NaiveBayes.fit(prepared.filter(col("subset") == TRAIN))
    return model.predict(prepared, "_row").drop("terms", "_row")


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the train and test row counts and the test accuracy."""
    is_test = col("subset") == TEST
    correct_count = count_if(is_test & (col("predicted") == col("label")))
    return predictions.agg(
        count_if(col("subset") == TRAIN).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        ratio(correct_count, count_if(is_test)).alias("accuracy"),
    )
