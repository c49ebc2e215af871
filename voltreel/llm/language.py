"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs over hashed letter n-grams of the full text.
The classifier for two related languages is trained on only those two, so its weights focus on the
few features that distinguish them.

Classifiers can only predict languages seen in training. To reject other languages, a likelihood
ratio compares the text's n-grams under the predicted language against a uniform baseline.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the
training set was empty. Rows are classified independently, so duplicates and null ids pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from voltreel.llm.batches import make_text_udf
from voltreel.llm.corpus import select_id_and_text, sanitise_text
from voltreel.llm.letters import normalised_letter_codes
from voltreel.llm.linear_models import SparseVector, fit_svm, sigmoid
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import top_k_per_key
from voltreel.storage.scratch import materialize, release_materialized

UNDETERMINED = "und"
# ISO 639-1 codes by family. All unlisted languages are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

SAMPLE_PER_LANGUAGE = 1_000
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
SVM_COST = 10.0
# A model with this many classifiers takes 128 MB. Larger models are rejected.
MAX_CLASSIFIERS = 2_048
# Expected fraction of a text made up of names, numbers and foreign-language quotations.
FOREIGN_SHARE = 0.5

# Also train on prefixes with these word counts; otherwise accuracy on short texts is poor.
_EXCERPT_WORDS = (2, 6)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A family or a single language, represented as a tuple of language codes.
_LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with one ``weights`` column per pairwise classifier.

    ``evidence`` maps each language to its n-gram log-likelihood ratios against a uniform baseline.
    """

    families: tuple[_LanguageGroup, ...]
    weights: np.ndarray
    evidence: Mapping[str, np.ndarray]

    def __call__(self, texts: pa.Array) -> pa.Array:
        prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(map(self.predict, texts.to_pylist()), prediction_type)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a score that rises from 0.5 with its minimum pairwise margin."""
        return self._choose(*profile(text))

    def accepts(self, text: str, min_score: float = 0.0) -> bool:
        """Return whether the prediction meets ``min_score`` and passes the likelihood check."""
        features, values = profile(text)
        language, score = self._choose(features, values)
        if not score or score < min_score:
            return False
        return bool(values**2 @ self.evidence[language].take(features) > 0)

    def _choose(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        if not self.families or not len(features):
            return UNDETERMINED, 0.0
        margins = dict(
            zip(self._duels, (values @ self.weights.take(features, axis=0)).tolist())
        )
        family, family_margin = _select_by_vote(self.families, margins)
        (language,), language_margin = _select_by_vote(
            [(language,) for language in family], margins
        )
        return language, float(sigmoid(4 * min(family_margin, language_margin)))

    @cached_property
    def _duels(self) -> list[tuple[_LanguageGroup, _LanguageGroup]]:
        return _duels(self.families)


def fit_language_model(
    documents: DataFrame,
    *,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Train on rows with a ``lang`` and a letter in ``text``, fitting each classifier in one task.

    Up to ``sample_per_language`` distinct texts per language are sampled by hash. Family-level
    classifiers split that limit across a family's languages, so all have similar training sizes.
    """
    spark = documents.sparkSession
    examples_udf = make_text_udf(
        spark,
        _build_training_examples,
        "array<struct<features: binary, values: binary>>",
    )
    texts = _sample_by_language(documents, sample_per_language)
    sample = materialize(
        texts.select("lang", "place", examples_udf("text").alias("lessons"))
    )
    languages = [
        row.lang for row in sample.select("lang").distinct().take(MAX_CLASSIFIERS + 2)
    ]
    family_groups = _group_by_family(languages, families)
    class_pairs = _duels(family_groups)
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(languages)} languages need too many machines; name their families"
        )

    weights = np.zeros((2**FEATURE_BITS, len(class_pairs)), np.float32)
    if class_pairs:
        assignments = [
            {
                "lang": language,
                "machine": classifier_id,
                "sign": sign,
                "sharers": len(group),
            }
            for classifier_id, pair in enumerate(class_pairs)
            for sign, group in zip((1, -1), pair)
            for language in group
        ]
        classifiers = (
            sample.join(
                broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
                "lang",
            )
            .filter((col("place") - 1) * col("sharers") < sample_per_language)
            .groupBy("machine")
            .applyInArrow(_train_classifier, "machine long, weights array<double>")
        )
        for classifier_id, learned_weights in zip(*classifiers.toArrow().columns):
            weights[:, classifier_id.as_py()] = learned_weights.values
    log_ratios = sample.groupBy("lang").applyInArrow(
        _compute_ngram_log_ratios, "lang string, ratios array<float>"
    )
    evidence = {
        lang.as_py(): np.array(ratios.values)
        for lang, ratios in zip(*log_ratios.toArrow().columns)
    }
    release_materialized(sample)
    return LanguageModel(family_groups, weights, evidence)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` between 0 and 1 for every row."""
    predict_udf = make_text_udf(
        documents.sparkSession, model, "lang_pred string, score double"
    )
    predictions = select_id_and_text(documents).select(
        "doc_id", predict_udf("text").alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Return the rows whose language prediction the model accepts, unchanged.

    A text mixing known languages scores about 0.5 and is kept unless ``min_score`` is higher.
    A model with no trained languages only rejects texts without letters.
    """
    if not model.families:
        return documents.filter(_has_letter())
    accepts_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_acceptance_mask, model, min_score),
        "boolean",
    )
    return documents.filter(accepts_udf(sanitise_text()))


def profile(text: str) -> SparseVector:
    """Return the square roots of the text's relative hashed n-gram frequencies.

    The vector has unit L2 norm, or is empty if the text has no letters.
    """
    codes = normalised_letter_codes(text)
    if len(codes) == 1:
        return np.empty(0, np.intp), np.empty(0, np.float32)
    ngram_hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngram_hashes.append((ngram_hashes[-1][:-1] + codes[length:]) * _HASH_MULTIPLIER)
    buckets = _hashes_to_buckets(np.concatenate(ngram_hashes))
    counts = np.bincount(buckets)
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(counts[features] / len(buckets), dtype=np.float32)


def _compute_acceptance_mask(
    model: LanguageModel, min_score: float, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [model.accepts(text, min_score) for text in texts.to_pylist()], pa.bool_()
    )


def _has_letter() -> Column:
    return sanitise_text().rlike(r"\p{L}")


def _sample_by_language(documents: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct texts with the lowest hashes for each language.

    Each language is downsampled to about twice that size before the shuffle to avoid skew.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    labelled = documents.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), text_hash, sanitise_text()
    )
    counts = labelled.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    with_counts = lookup_join(labelled, materialize(counts), ["lang"])
    sampled = with_counts.filter(
        col("draw") / 2.0**63 * col("texts") < 2 * size
    ).drop("texts")
    return top_k_per_key(sampled.distinct(), ["lang"], ["draw"], size)


def _build_training_examples(texts: pa.Array) -> pa.Array:
    """Return serialised n-gram profiles for each text and its leading-word excerpts."""
    examples = []
    for text in texts.to_pylist():
        excerpts = [" ".join(text.split(maxsplit=n)[:n]) for n in _EXCERPT_WORDS]
        profiles = map(profile, dict.fromkeys([text, *excerpts]))
        examples.append(
            [
                (features.astype("<u2").tobytes(), values.tobytes())
                for features, values in profiles
            ]
        )
    return pa.array(
        examples, pa.list_(pa.struct({"features": pa.binary(), "values": pa.binary()}))
    )


def _train_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
    examples = rows["lessons"].combine_chunks()
    profiles = list(map(_deserialise_profile, examples.flatten().to_pylist()))
    labels = np.repeat(rows["sign"].to_numpy(), examples.value_lengths())
    weights = fit_svm(profiles, labels, 2**FEATURE_BITS, SVM_COST)
    return pa.table({"machine": rows["machine"][:1], "weights": [weights]})


def _compute_ngram_log_ratios(rows: pa.Table) -> pa.Table:
    frequencies = np.zeros(2**FEATURE_BITS, np.float32)
    for full_text_profile, *_ in rows.sort_by("place")["lessons"].to_pylist():
        features, values = _deserialise_profile(full_text_profile)
        frequencies[features] += values**2 / len(rows)
    log_ratios = np.log(
        FOREIGN_SHARE + (1 - FOREIGN_SHARE) * frequencies * len(frequencies)
    )
    # Ignore the space unigram, which is common to all scripts.
    log_ratios[_hashes_to_buckets(normalised_letter_codes("") * _HASH_MULTIPLIER)] = 0
    return pa.table({"lang": rows["lang"][:1], "ratios": [log_ratios]})


def _deserialise_profile(lesson: dict) -> SparseVector:
    return np.frombuffer(lesson["features"], "<u2"), np.frombuffer(
        lesson["values"], np.float32
    )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - FEATURE_BITS)


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, str]
) -> tuple[_LanguageGroup, ...]:
    """Group languages by family, falling back to the base language for tags like ``pt-BR``."""
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    members: dict[str | None, _LanguageGroup] = {}
    for language in sorted(languages):
        family = family_by_code.get(language) or family_by_code.get(
            language.partition("-")[0].lower()
        )
        members[family] = (*members.get(family, ()), language)
    return tuple(members.values())


def _duels(
    families: tuple[_LanguageGroup, ...],
) -> list[tuple[_LanguageGroup, _LanguageGroup]]:
    language_pairs = (
        ((a,), (b,)) for family in families for a, b in combinations(family, 2)
    )
    return [*combinations(families, 2), *language_pairs]


def _select_by_vote(
    groups: Iterable[_LanguageGroup], margins: Mapping[tuple, float]
) -> tuple[_LanguageGroup, float]:
    """Return the group with the most pairwise votes, along with its minimum margin.

    Ties are broken by minimum margin, then by input order.
    """
    margins_by_group = {group: [np.inf] for group in groups}
    for pair in combinations(margins_by_group, 2):
        margins_by_group[pair[0]].append(margins[pair])
        margins_by_group[pair[1]].append(-margins[pair])
    scores = {
        group: (sum(m > 0 for m in values), min(values))
        for group, values in margins_by_group.items()
    }
    best_group = max(scores, key=scores.get)
    return best_group, scores[best_group][1]
