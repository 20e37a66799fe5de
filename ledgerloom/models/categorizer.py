"""A transaction classifier trained on manual labels, for when keyword rules stop scaling.

The model is naive Bayes over narration tokens, the amount bucket and the rule-based category. It
needs no iterative training, tolerates label noise, and learns merchant terms such as DAIRY or
CLINIC that no rule covers.

Tokens and labels are both free text, so the model is stored as two tables and applied with a join.
Storage is sparse: it holds only the observed feature-label pairs, without pruning any.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    floor,
    lit,
    log1p,
    log2,
    md5,
    signum,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from ledgerloom.functions import narration
from ledgerloom.operators.frames import columns_except
from ledgerloom.operators.lookups import lookup
from ledgerloom.schema import UNCATEGORIZED
from ledgerloom.session import materialize, materialize_with_metrics
from ledgerloom.sources.store import Store

log = logging.getLogger(__name__)

# Pseudo-count per label, allocated by the overall feature distribution. A common feature is then
# weak evidence for a rare label, while a rare feature is strong evidence.
_PRIOR_FEATURE_COUNT = 30
# Additive smoothing for that distribution, so one chance co-occurrence weighs less than many.
_DOUBT = 5
_BIAS_FEATURE = "any"


@dataclass(frozen=True)
class Categorizer:
    """A fitted model for rows with ``narration``, ``amount`` and ``rule_category``.

    A label's score is its ``prior``, minus its ``penalty`` for each in-vocabulary feature of the
    row, plus the ``gain`` (stored in ``clues``) of each feature seen with that label in training.
    """

    labels: DataFrame
    clues: DataFrame

    @classmethod
    def fit(cls, labeled: DataFrame) -> "Categorizer":
        """Fit on rows with a ``label``. Empty input yields a model with no categories."""
        count = col("count")
        pairs = labeled.select(explode(_clues()).alias("clue"), "label")
        counts, metrics = materialize_with_metrics(
            pairs.groupBy(pairs.columns).count(), uses=F.sum(count)
        )
        pseudo_count = (F.sum(count) + _DOUBT) * _PRIOR_FEATURE_COUNT / metrics["uses"]
        priors = counts.groupBy("clue").agg(pseudo_count.alias("expected"))
        gain = log1p(count / col("expected")).alias("gain")
        labels = counts.groupBy("label").agg(
            F.log(F.max(count)).alias("prior"),
            log1p(F.sum(count) / _PRIOR_FEATURE_COUNT).alias("penalty"),
        )
        return cls(
            labels,
            materialize(counts.join(priors, "clue").select("clue", "label", gain)),
        )

    @classmethod
    def load(cls, store: Store) -> "Categorizer":
        """Load the model most recently saved by :meth:`publish`."""
        return cls(store.read("model_labels"), store.read("model_clues"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and a ``confidence`` in [0, 1], breaking ties by label name.

        Rows with identical features, such as most payments to one merchant, are scored only once.
        """
        key = unhex(md5(to_json("_clues")))
        featurized = materialize(
            df.withColumn("_clues", _clues()).withColumn("_case", key)
        )
        features = featurized.select("_case", "_clues").distinct()
        predictions = self._verdicts(
            features.select("_case", explode("_clues").alias("clue"))
        )
        return featurized.join(lookup(predictions), "_case", "left").select(
            *columns_except(df),
            coalesce("_likeliest", lit(UNCATEGORIZED)).alias("predicted_category"),
            zeroifnull("_confidence").alias("confidence"),
        )

    def _verdicts(self, features: DataFrame) -> DataFrame:
        vocabulary = lookup(self.clues.select("clue").distinct())
        in_vocab_counts = (
            features.join(vocabulary, "clue", "left_semi").groupBy("_case").count()
        )
        log_score = col("prior") - col("count") * col("penalty") + col("gain")
        score_gap = F.max("evidence").over(Window.partitionBy("_case")) - col(
            "evidence"
        )
        return (
            features.join(lookup(self.clues), "clue")
            .groupBy("_case", "label")
            .agg(F.sum("gain").alias("gain"))
            .join(lookup(self.labels), "label")
            .join(in_vocab_counts, "_case")
            .withColumn("evidence", F.round(log_score, 9))
            .withColumn("behind", score_gap)
            .groupBy("_case")
            .agg(
                F.min(when(col("behind") == 0, col("label"))).alias("_likeliest"),
                (1 / F.sum(exp(-col("behind")))).alias("_confidence"),
            )
        )

    def publish(self, store: Store, held_out: DataFrame) -> Store:
        """Save the model and an ``accuracy`` table comparing it with the rules on held-out data."""

        def accuracy_score(prediction_col: str) -> Column:
            return avg((col(prediction_col) == col("label")).cast("double"))

        accuracy = self.predict(held_out).agg(
            F.count("*").alias("labeled_lines"),
            accuracy_score("predicted_category").alias("model_accuracy"),
            accuracy_score("rule_category").alias("rule_accuracy"),
        )
        store.commit(
            {
                "accuracy": accuracy,
                "model_labels": self.labels,
                "model_clues": self.clues,
            }
        )

        count, model_acc, rule_acc = store.read("accuracy").first()
        if count:
            log.info(
                "Accuracy on %d unseen labels: model %.3f, rules %.3f",
                count,
                model_acc,
                rule_acc,
            )
        return store


def _clues() -> Column:
    """Build token and metadata features. A constant bias feature ensures every label is scored."""
    amount = col("amount")
    metadata_features = array(
        lit(_BIAS_FEATURE),
        concat_ws(":", lit("rule"), "rule_category"),
        concat_ws(":", lit("size"), signum(amount), floor(log2(F.abs(amount) + 1))),
    )
    return concat(narration.words(col("narration"), shortest=3), metadata_features)
