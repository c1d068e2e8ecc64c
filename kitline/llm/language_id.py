"""Hierarchical language identification: predict the family, then the language with one-vs-one classifiers.

Features are the square roots of a text's hashed byte n-gram frequencies. Each family has a one-vs-rest linear
support vector machine (SVM). Within a family, each language pair has its own classifier, which can specialise in
the few features that distinguish the two. Each classifier is trained in a separate task.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
    xxhash64,
)

from kitline.llm.frames import limit_arrow_batches, with_struct_fields
from kitline.llm.linear_svm import fit_svm
from kitline.llm.words import make_translation_table, iter_chunks

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are close enough to be mistaken for each other.
_FAMILY_MEMBERS = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic-latin": "bs cs hr pl sk sl",
    "slavic-cyrillic": "be bg mk ru sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "as bn gu hi mr ne pa sa",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
    "bantu": "rw sn sw xh zu",
}
FAMILIES = {
    code: family for family, codes in _FAMILY_MEMBERS.items() for code in codes.split()
}

_FEATURE_HASH_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAMS_PER_BATCH = 1 << 16
_NON_LETTER_TRANSLATION = make_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)
# Limits the model to 128 MiB, since it is broadcast to every executor.
_MAX_CLASSIFIERS = 4096
# Maps a margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
_PREDICTION_ARROW_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("family", pa.string()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class LanguageFamilyModel:
    """A family's ``languages`` with the weights of its one-vs-rest and pairwise classifiers."""

    name: str
    languages: list[str]
    against_others: np.ndarray
    pairwise: np.ndarray

    def elect(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each text, the index of the language with the most pairwise votes and its minimum margin.

        Ties are broken by the larger minimum margin, then by language order.
        """
        num_languages = len(self.languages)
        first, second = np.triu_indices(num_languages, 1)
        margins = np.full((len(features), num_languages, num_languages), np.inf)
        margins[:, first, second] = _margins(features, self.pairwise)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        winners = np.argmax(
            (margins > 0).sum(axis=2) + _confidence(min_margins) / 2, axis=1
        )
        return winners, min_margins[np.arange(len(features)), winners]


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    rows_per_side: int = 1000,
    cost: float = 10.0,
) -> list[LanguageFamilyModel]:
    """Train a language identification model on ``labelled`` (``text``, ``lang``).

    Rows with no language or no letters are ignored; if none remain, the model is empty. A language missing from
    ``families`` forms its own family. ``cost`` trades off training error against margin width.

    ``rows_per_side`` bounds the sample: each class of a binary classifier gets that many full texts, split evenly
    across its languages. Sampling takes the distinct texts with the smallest hashes, so the model does not depend
    on ids, row order or partitioning.
    """
    spark = labelled.sparkSession
    limit_arrow_batches(spark)
    df = labelled.select(col("lang").cast("string"), _valid_text().alias("text"))
    df = df.where(isnotnull("lang") & has_letter(col("text"))).withColumn(
        "draw", xxhash64("text")
    )
    counts = dict(
        df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(_MAX_CLASSIFIERS + 1)
        .collect()
    )

    members = {}
    for language in sorted(counts):
        members.setdefault(families.get(language, language), []).append(language)
    if (
        sum(1 + math.comb(len(langs), 2) for langs in members.values())
        > _MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"These languages and families need more than {_MAX_CLASSIFIERS} machines."
        )
    class_pairs = [(langs, sorted(counts.keys() - langs)) for langs in members.values()]
    class_pairs += [
        ([first], [second])
        for langs in members.values()
        for first, second in combinations(langs, 2)
    ]

    weights = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    if len(counts) > 1:
        quotas = [
            (
                classifier_id,
                language,
                label,
                math.ceil(rows_per_side / len(class_langs)),
            )
            for classifier_id, class_pair in enumerate(class_pairs)
            for class_langs, label in zip(class_pair, (1, -1))
            for language in class_langs
        ]
        quotas = spark.createDataFrame(
            pa.table(list(zip(*quotas)), ["duel", "lang", "sign", "quota"])
        )
        examples = (
            _sample_per_language(df, counts, rows_per_side)
            .join(quotas, "lang")
            .where("place <= quota")
        )
        by_classifier = examples.repartition(len(class_pairs), "duel").groupBy("duel")
        classifiers = by_classifier.applyInArrow(
            lambda table: _fit_binary_classifier(table, cost),
            "duel long, weights binary",
        )
        for classifier_id, weight_bytes in classifiers.collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)

    pairwise = np.split(
        weights[len(members) :],
        np.cumsum([math.comb(len(langs), 2) for langs in members.values()]),
    )
    return [
        LanguageFamilyModel(name, langs, *classifiers)
        for (name, langs), *classifiers in zip(members.items(), weights, pairwise)
    ]


def identify_languages(
    documents: DataFrame, model: list[LanguageFamilyModel]
) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, based only on the full ``text``.

    The score is the product of the family and language confidences; a tie at either level halves it. Null texts,
    texts without letters, and all texts under an empty model get ``und``, a null family and a score of 0.
    """
    limit_arrow_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        [vars(family) for family in model]
    )

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        families = [LanguageFamilyModel(**fields) for fields in broadcast_model.value]
        for texts in batches:
            predictions = pa.repeat(
                pa.scalar((UNDETERMINED, None, 0.0), _PREDICTION_ARROW_TYPE), len(texts)
            )
            if families:
                results = [
                    row
                    for features in _features(texts)
                    for row in _predict(families, features)
                ]
                predictions = pc.if_else(
                    texts.is_valid(),
                    pa.array(results, _PREDICTION_ARROW_TYPE),
                    predictions,
                )
            yield predictions

    text = _valid_text()
    predict_udf = arrow_udf(
        predict_batches, "lang_pred string, family string, score double"
    )
    return with_struct_fields(documents, predict_udf(when(has_letter(text), text)))


def drop_unidentified(
    documents: DataFrame, model: list[LanguageFamilyModel], min_score: float = 0.5
) -> DataFrame:
    """Return the original rows whose language is identified with a score of at least ``min_score``.

    An empty model cannot score texts, so it drops only those without letters.
    """
    if not model:
        return documents.where(has_letter(col("text")))
    identified = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    return identified.where(isnotnull("family") & (col("score") >= min_score)).select(
        "row.*"
    )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return features and rank (``place``) for each language's first ``sample_size`` distinct texts by ``draw``."""
    # Prefilter to the low end of the hash range, with a safety margin, before extracting features and ranking.
    fractions = create_map(
        *[
            lit(x)
            for lang, count in counts.items()
            for x in (lang, (1.5 * sample_size + 50) / count)
        ]
    )
    sampled = df.where(col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")])
    deduplicated = sampled.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    features_df = with_struct_fields(
        deduplicated, arrow_udf(_sparse_features, "slots binary, values binary")("text")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        features_df.drop("text")
        .withColumn("place", rank)
        .where(col("place") <= sample_size)
    )


def _sparse_features(texts: pa.Array) -> pa.Array:
    rows = [
        (
            np.flatnonzero(row).astype(np.uint16).tobytes(),
            row[row > 0].astype(np.float16).tobytes(),
        )
        for features in _features(texts)
        for row in features
    ]
    return pa.array(rows, pa.struct([("slots", pa.binary()), ("values", pa.binary())]))


def _fit_binary_classifier(examples: pa.Table, cost: float) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    rows = [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float16),
        )
        for indices, values in zip(examples["slots"], examples["values"])
    ]
    weights = fit_svm(rows, examples["sign"].to_numpy(), _NUM_FEATURES, cost)
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of unit-norm feature vectors from the 1- to 4-byte n-grams of each text's lowercased letters."""
    for chunk in iter_chunks(pc.utf8_lower(texts)):
        counts = np.zeros((len(chunk), _NUM_FEATURES), np.float32)
        for row, text in zip(counts, chunk):
            letters = b" ".join(
                [b"", *text.translate(_NON_LETTER_TRANSLATION).split(), b"   "]
            )
            windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
            for start in range(0, len(windows), _NGRAMS_PER_BATCH):
                ngrams = (
                    windows[start : start + _NGRAMS_PER_BATCH].copy() & _NGRAM_MASKS
                )
                indices = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_HASH_BITS)
                row += np.bincount(indices.ravel(), minlength=_NUM_FEATURES)
        yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _predict(
    families: list[LanguageFamilyModel], features: np.ndarray
) -> list[tuple[str, str, float]]:
    margins = _margins(
        features, np.stack([family.against_others for family in families])
    )
    family_indices = margins.argmax(axis=1)
    ranked = np.sort(margins, axis=1)
    family_margins = (
        (ranked[:, -1] - ranked[:, -2]) / 2
        if len(families) > 1
        else np.full(len(features), np.inf)
    )

    predictions = [None] * len(features)
    for index in np.unique(family_indices):
        family, rows = families[index], np.flatnonzero(family_indices == index)
        winners, min_margins = family.elect(features[rows])
        for row, winner, score in zip(
            rows, winners, _confidence(family_margins[rows]) * _confidence(min_margins)
        ):
            predictions[row] = (family.languages[winner], family.name, float(score))
    return predictions


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each text's margin per classifier, using separate dot products so batching cannot affect the result."""
    return np.vecdot(features[:, None, :], weights).astype(float)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_CONFIDENCE_SLOPE * margins / 2)) / 2
