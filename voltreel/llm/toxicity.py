"""Toxicity scoring that is robust to obfuscated spelling.

Each text is normalised in full by ``deobfuscation`` and then scored by a logistic regression. Its
features (*cues*) are words and word prefixes associated with toxic labels. There is no built-in
word list, so the model supports any language that has labels.

Null or empty text has no features and gets the lowest score, which is 0 if there are no labels.
Rows are scored independently, so duplicates and null ids pass through. Labels that are null, not 0
or 1, or match no document are ignored, and a document with conflicting labels counts as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    explode,
    length,
    lit,
    log,
    split,
    try_divide,
    xxhash64,
)

from voltreel.llm.batches import Broadcastable, make_text_udf
from voltreel.llm.character_model import fit_character_model
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.deobfuscation import Deobfuscator
from voltreel.llm.letters import plain_words
from voltreel.llm.linear_models import fit_sparse_logistic, sigmoid
from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize, release_materialized

SAMPLE_DOCUMENTS = 20_000
MAX_CANDIDATE_FEATURES = 3_000
STEM_LENGTHS = range(3, 9)
L2_PENALTY = 2.0
# Feature dropout: each document is repeated this many times, and toxic copies keep this fraction
# of their features. Otherwise the model would expect as many as a typical toxic document has.
DROPOUT_ROUNDS = 4
FEATURE_KEEP_RATE = 0.4


class FeatureMatcher(Broadcastable):
    """Matches features in ``plain_words``. All start with a space; whole words end with one too."""

    def __init__(self, features: Sequence[str]):
        self.cues = list(features)

    def __call__(self, texts: pa.Array) -> pa.Array:
        match_type = pa.struct({"cue": pa.int32(), "strength": pa.float64()})
        matches = [list(self.strengths(words).items()) for words in texts.to_pylist()]
        return pa.array(matches, pa.list_(match_type))

    def strengths(self, words: str) -> dict[int, float]:
        """Map each matched feature index to its saturating term frequency, in the range [1, 2)."""
        counts = (
            Counter(feature_idx for _, feature_idx in self._matcher.iter(words))
            if self.cues
            else {}
        )
        return {feature_idx: 2 - 1 / count for feature_idx, count in counts.items()}

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for feature_idx, feature in enumerate(self.cues):
            automaton.add_word(feature, feature_idx)
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and a logistic regression with one weight per feature in ``finder``."""

    deobfuscator: Deobfuscator
    finder: FeatureMatcher
    weights: np.ndarray
    intercept: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        margins = [self._margin(text) for text in self.deobfuscator(texts).to_pylist()]
        return pa.array(sigmoid(np.array(margins)))

    def _margin(self, deobfuscated_text: str) -> float:
        feature_values = self.finder.strengths(plain_words(deobfuscated_text))
        return self.intercept + sum(
            self.weights[i] * value for i, value in feature_values.items()
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Fit a model to documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    The character model is fitted to all texts. The classifier is fitted to at most
    ``sample_documents`` labelled documents, sampled by a hash of their ids.
    """
    spark = documents.sparkSession
    deobfuscator = Deobfuscator(fit_character_model(documents))
    sample = materialize(
        _sample_deobfuscated_documents(
            documents, labels, deobfuscator, sample_documents
        )
    )
    candidate_matcher = FeatureMatcher(_select_candidate_features(sample))
    match_udf = make_text_udf(
        spark, candidate_matcher, "array<struct<cue: int, strength: double>>"
    )
    # Deduplicate by id so that the collected rows never exceed the sample size.
    with_features = sample.withColumn("found", match_udf("words"))
    examples = (
        with_features.groupBy("doc_id", "toxic")
        .agg(F.max("found").alias("found"))
        .toArrow()
    )
    release_materialized(sample)
    if not examples:
        return ToxicityModel(deobfuscator, candidate_matcher, np.empty(0), -np.inf)

    weights, intercept = _fit_weights(examples.sort_by("doc_id"))
    nonzero_indices = np.flatnonzero(weights)
    matcher = FeatureMatcher([candidate_matcher.cues[i] for i in nonzero_indices])
    return ToxicityModel(deobfuscator, matcher, weights[nonzero_indices], intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic."""
    score_udf = make_text_udf(documents.sparkSession, model, "double")
    return select_id_and_text(documents).select(
        "doc_id", score_udf("text").alias("score")
    )


def _fit_weights(examples: pa.Table) -> tuple[np.ndarray, float]:
    matches = pa.concat_arrays(DROPOUT_ROUNDS * examples["found"].chunks)
    labels = np.tile(examples["toxic"].to_numpy(), DROPOUT_ROUNDS)
    feature_indices, feature_values = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    row_indices = matches.value_parent_indices().to_numpy()
    draws = np.random.default_rng(0).random(len(feature_indices))
    retained = np.flatnonzero((labels[row_indices] == 0) | (draws < FEATURE_KEEP_RATE))
    sorted_by_feature = retained[np.argsort(feature_indices[retained], kind="stable")]
    columns = np.split(
        sorted_by_feature, np.cumsum(np.bincount(feature_indices[retained]))
    )[:-1]
    sparse_columns = [
        (row_indices[column], feature_values[column]) for column in columns
    ]
    return fit_sparse_logistic(sparse_columns, labels, L2_PENALTY)


def _sample_deobfuscated_documents(
    documents: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents: ``doc_id``, ``toxic``, deobfuscated ``words``."""
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    words_udf = make_text_udf(
        documents.sparkSession, partial(_deobfuscate_words, deobfuscator), "string"
    )
    labelled = lookup_join(
        select_id_and_text(documents), materialize(sampled_labels), ["doc_id"]
    )
    return labelled.select("doc_id", "toxic", words_udf("text").alias("words"))


def _deobfuscate_words(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    return pa.array(map(plain_words, deobfuscator(texts).to_pylist()), pa.string())


def _select_candidate_features(sample: DataFrame) -> list[str]:
    """Return features overrepresented in toxic documents, highest log-likelihood ratio first."""
    base_rate = lit(sample.agg(avg("toxic")).first()[0] or 1.0)
    word = concat(lit(" "), "word", lit(" "))
    features = array_distinct(
        array(word, *(word.substr(1, 1 + n) for n in STEM_LENGTHS))
    )
    n_toxic = col("toxic")
    n_clean = col("seen") - col("toxic")
    toxic_rate = (n_toxic + base_rate) / (col("seen") + 1)
    llr = n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        try_divide(1 - toxic_rate, 1 - base_rate)
    )
    ranked = (
        sample.select(
            "toxic", explode(array_distinct(split("words", " "))).alias("word")
        )
        .filter(col("word") != "")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("seen"))
        .select(explode(features).alias("cue"), "toxic", "seen")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter((n_toxic >= 2) & (toxic_rate - base_rate > (1 - base_rate) / 4))
        .orderBy(llr.desc(), length("cue"), "cue")
    )
    return [row.cue for row in ranked.select("cue").take(MAX_CANDIDATE_FEATURES)]
