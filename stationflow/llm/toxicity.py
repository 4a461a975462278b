"""Score documents for toxicity using weak supervision (based on Ratner et al., 2016).

Lexicon and regex voters (labelling functions) vote on every document. A generative label model
estimates their accuracies and dependencies, and converts the votes into a probability. A logistic
regression trained on these soft labels over the whole corpus produces the final score. Full texts
are scanned once to extract cues. Labelled texts are scanned twice more: to detect duplicates and
to mine stems.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from stationflow.cluster import materialize, get_parallelism
from stationflow.llm.batches import slice_batches
from stationflow.llm.corpus import (
    array_constant,
    skew_join,
    documents,
    broadcast_if_small,
    checkpoint_and_clean_shuffle,
    small_batches,
)
from stationflow.llm.jaccard_join import JaccardJoin
from stationflow.llm.label_model import LabelModel, soft_labels, vote_matrix
from stationflow.llm.toxicity_voters import (
    Cues,
    StemmedTexts,
    Voter,
    choose_voters,
    is_significantly_toxic,
)

_LENGTH_CLASSES = 32
_EXAMPLES_PER_TASK = 250_000


def _weighted_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``label``, ``weight`` and ``leads`` for each labelled ``doc_id``.

    Exact and near duplicates with the same label form a group, and ``leads`` flags its
    representative. A group counts as one observation, so its members share a total weight of 1.
    Texts without words are treated as duplicates of one another.
    """
    label = F.max(col("toxic").cast("int")).alias("label")
    doc_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id").agg(label)
    )
    doc_labels = broadcast_if_small(doc_labels)
    components = JaccardJoin.of(documents(docs).join(doc_labels, "doc_id")).components()
    group_key = xxhash64(when(col("n_shingles") > 0, col("component_id")), "label")
    members = materialize(
        components.join(doc_labels, "doc_id").select(
            "doc_id", "label", group_key.alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    joined_df = skew_join(members, groups.filter("size > 1"), "group", ["doc_id"])
    return joined_df.groupBy("doc_id", "label").agg(
        F.min(1 / coalesce("size", lit(1))).alias("weight"),
        bool_or(col("doc_id") == coalesce("leader", "doc_id")).alias("leads"),
    )


def _mine_stems(docs: DataFrame, doc_labels: DataFrame) -> list[str]:
    """Return stems significantly associated with toxic rows, weighting each row by ``weight``."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            stemmed, labels = StemmedTexts(batch["text"]), batch["label"].to_numpy()
            weights = [
                batch["weight"].to_numpy() * (labels == label) for label in (1, 0)
            ]
            for stems in map(pa.Array.dictionary_encode, stemmed.stems()):
                rows, stem_ids, counts = stemmed.hits(stems.indices)
                toxic, clean = (
                    np.bincount(stem_ids, counts * weight[rows]).astype(float)
                    for weight in weights
                )
                yield pa.record_batch(
                    [stems.dictionary, toxic, clean], ["stem", "toxic", "clean"]
                )

    labelled_df = documents(docs).join(doc_labels, "doc_id")
    by_stem = labelled_df.mapInArrow(
        count_stems, "stem string, toxic double, clean double"
    ).groupBy("stem")
    stem_counts = checkpoint_and_clean_shuffle(
        by_stem.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # Under the null hypothesis, rare stems follow the toxic share of hits, common ones of documents.
    hit_share = stem_counts.selectExpr(
        "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()[0]
    doc_share = doc_labels.selectExpr(
        "try_divide(sum(weight * label), sum(weight))"
    ).first()[0]
    if not 0 < (toxic_share := max(hit_share or 0, doc_share or 0)) < 1:
        return []

    @arrow_udf("boolean")
    def is_significant(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array(
            is_significantly_toxic(toxic.to_numpy(), clean.to_numpy(), toxic_share)
        )

    return sorted(
        row.stem
        for row in stem_counts.filter(is_significant("toxic", "clean")).collect()
    )


def _extract_cues(df: DataFrame, cues: Cues) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and ``cues``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_words, cue_ids = cues.found_in(batch["text"])
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("n_words", n_words).append_column(
                "cues", cue_ids
            )

    passthrough_schema = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        extract, f"{passthrough_schema}, n_words long, cues array<int>"
    )


def _sample_labelled_rows(cues_df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` duplicate-group representatives by text hash."""
    labelled_df = cues_df.filter("leads").select("lot", "label", "n_words", "cues")
    n_texts = labelled_df.agg(approx_count_distinct("lot")).first()[0]
    sampled_df = labelled_df.filter(
        col("lot") <= 1.25 * max_rows / max(n_texts, 1)
    ).distinct()
    return sampled_df.orderBy("lot", "label").limit(max_rows).toArrow()


def _votes(voters: list[Voter]) -> Column:
    """Return the indices of the voters that fire on the ``cues`` column."""

    def fires(voter: Voter) -> Column:
        return size(F.filter("cues", lambda cue: cue.isin(*voter.cues))) >= voter.least

    return array_compact(array(*[when(fires(v), i) for i, v in enumerate(voters)]))


def _features(cues: Cues, voters: list[Voter]) -> Column:
    """Return feature indices for a text's cues, votes and length bucket, once per occurrence."""
    length_bucket = floor(log2(col("n_words") + 1)).cast("int")
    votes = transform(_votes(voters), lambda i: i + len(cues))
    return concat("cues", votes, array(length_bucket + len(cues) + len(voters)))


def _fit_classifier(
    examples: DataFrame, label_model: LabelModel, n_features: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with each example in both classes, weighted by its soft label."""

    @arrow_udf("double")
    def predict_proba(votes: pa.Array, labels: pa.Array) -> pa.Array:
        matrix = vote_matrix(votes, len(label_model.parents))
        return pa.array(soft_labels(label_model.posterior, matrix, labels))

    if not (n_docs := examples.agg(F.sum("count")).first()[0]):
        return 0.0, np.zeros(n_features)
    # Clip soft labels away from 0 and 1 so the fit converges even if all rows have the same label.
    soft_label = least(
        greatest(predict_proba("votes", "label"), lit(1e-4)), lit(1 - 1e-4)
    )
    weighted_df = examples.withColumn("soft", soft_label).select(
        col("features").cast("array<string>").alias("names"),
        expr(
            "stack(2, 1.0D, count * soft, 0.0D, count * (1 - soft)) AS (label, weight)"
        ),
    )
    vocab = list(map(str, range(n_features)))
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, "names", "features"
    ).transform(weighted_df)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_docs,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(materialize(vectors.drop("names")))
    return model.intercept, model.coefficients.toArray()


@dataclass(frozen=True)
class ToxicityModel:
    cues: Cues
    voters: list[Voter]
    label_model: LabelModel
    intercept: float
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] that depends only on its text."""
        return self.score_cues(_extract_cues(documents(docs), self.cues))

    def score_cues(self, cues_df: DataFrame) -> DataFrame:
        weights = array_constant(self.weights.tolist(), "double")
        log_odds = aggregate(
            _features(self.cues, self.voters),
            lit(self.intercept),
            lambda acc, feature: acc + get(weights, feature),
        )
        return cues_df.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_induced: int = 40,
    max_labelled: int = 50_000,
    penalty: float = 0.3,
) -> tuple[DataFrame, ToxicityModel]:
    """Fit a model on ``docs`` and return the scores and the model. Duplicate rows are each scored.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents. If it is
    empty, only the built-in voters are used. Other values are treated as unlabelled, and
    conflicting labels resolve to 1. An empty text scores like any other text without cues.

    Labelled exact and near duplicates count as one row per label throughout training. The model
    includes every stem significantly associated with toxic rows, and up to ``max_induced`` voters
    induced from those stems. Voters are selected on a sample of at most ``max_labelled`` labelled
    rows; every other step uses all rows. ``penalty`` is the precision of the Gaussian prior on each
    classifier weight (L2 regularization).
    """
    doc_labels = broadcast_if_small(_weighted_labels(docs, labels))
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    with small_batches(docs.sparkSession):
        cues = Cues.including(_mine_stems(docs, doc_labels))
        cues_df = _extract_cues(documents(docs, sample_key.alias("lot")), cues)
        cues_df = materialize(cues_df.join(doc_labels, "doc_id", "left"))

    voters = choose_voters(
        cues, _sample_labelled_rows(cues_df, max_labelled), max_induced
    )
    columns = (
        _votes(voters).alias("votes"),
        _features(cues, voters).alias("features"),
        "label",
    )
    grouped = cues_df.select(*columns, "weight").groupBy("votes", "features", "label")
    examples = materialize(
        grouped.agg(F.sum(coalesce("weight", lit(1.0))).alias("count"))
    )
    n_tasks = max(
        get_parallelism(examples), math.ceil(examples.count() / _EXAMPLES_PER_TASK)
    )
    vote_patterns = examples.groupBy("votes", "label").agg(
        F.sum("count").alias("count")
    )
    label_model = LabelModel.fit(
        materialize(vote_patterns.coalesce(n_tasks)), len(voters)
    )
    n_features = len(cues) + len(voters) + _LENGTH_CLASSES
    classifier = _fit_classifier(
        examples.coalesce(n_tasks), label_model, n_features, penalty
    )
    model = ToxicityModel(cues, voters, label_model, *classifier)
    return model.score_cues(cues_df), model
