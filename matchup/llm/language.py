"""Language identification by the nearest of several centroids per language.

A text becomes a vector of byte trigrams, hashed into a fixed number of
features, weighted by TF-IDF and scaled to length one. Letters count in lower
case and everything between words as one space. Each language is described by
a few centroids, so that one with several kinds of text isn't averaged into a
single point. The nearest centroid by cosine names the language, and a text too
far from all of them is rejected. How far is too far depends on the language and
on the text's length, for a short text is far even from its own language. Both
are learnt from texts that the centroids haven't seen.

Document frequencies cover all training texts. Centroids and limits are fitted on
a bounded sample of ``SAMPLE`` texts per language, one task per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.words import parts, utf8
from matchup.session import join_path

FEATURES = 4096
CENTROIDS = 3
#: Texts per language, about, that the centroids and limits are fitted on.
SAMPLE = 300
#: A text is rejected below this part of the cosine that all but a twentieth of
#: the known texts of its length reach.
LEEWAY = 0.5
#: Classes of length, each up to twice as long as the one before.
LENGTHS = 14
UNKNOWN = "und"

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def count_trigrams(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text (texts by features)."""
    data, at = utf8(texts)
    # Two spaces around every text keep trigrams from reaching into the next.
    shift = 2 * np.arange(len(texts) + 1)
    letters = np.zeros(len(data) + shift[-1] + 2, np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    letters[np.arange(len(data)) + shift[owner] + 2] = _LETTER[data]
    trigrams = letters[:-2] * np.uint32(155 * 155) + letters[1:-1] * np.uint32(155) + letters[2:]
    owner = np.repeat(np.arange(len(texts)), np.diff(at) + 2)
    some = np.flatnonzero((letters[1:-1] > 0)[:len(owner)])
    hashed = (trigrams[some] * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(owner[some] * FEATURES + hashed, minlength=len(texts) * FEATURES)
    return counts.reshape(len(texts), FEATURES)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts, dtype=np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(max=LENGTHS - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in parts(whole, "text", 1 << 20)):
        for i in range(0, batch.num_rows, 256):
            yield batch.slice(i, 256)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES + 1, np.int64)
    for batch in _blocks(batches):
        found[:-1] += (count_trigrams(batch.column("text")) > 0).sum(axis=0)
        found[-1] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(found)], names=["feature", "n"])


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means that starts from the text farthest from those chosen so far."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(k, len(vectors)) - 1):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def cosine_limits(texts: list[str], centres: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each class of length, the cosine below which a text isn't in the language of ``texts`` and ``centres``.

    Each text is also measured by pieces of every length from its middle, for
    there may be no short or no long texts. A class without any has the limit of
    the one before.
    """
    pieces = {text[max(0, len(text) // 2 - half):len(text) // 2 + half] for text in texts for half in 1 << np.arange(LENGTHS)} | set(texts)
    cosine, length = [], []
    for block in _blocks([pa.record_batch({"text": pa.array(sorted(pieces), pa.string())})]):
        counts = count_trigrams(block.column("text"))
        some = counts.any(axis=1)
        cosine.append((_vectors(counts, idf) @ centres.T).max(axis=1)[some])
        length.append(_length_class(counts)[some])
    cosine, length = np.concatenate(cosine), np.concatenate(length)
    limits = np.zeros(LENGTHS)
    for i in range(LENGTHS):
        known = cosine[length == i]
        limits[i] = LEEWAY * np.quantile(known, 0.05) if len(known) else limits[max(i - 1, 0)]
    return limits


class LanguageModel(NamedTuple):
    """Centroids with the language of each, the weight of every feature, and each centroid's lowest cosine by length."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows with a text and a language; others are left out.

    The model is small and bounded: ``centroids`` vectors of ``FEATURES``
    numbers for each language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    found = (rows.select("text").mapInArrow(_document_frequencies, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).orderBy("feature").toArrow()["n"].to_numpy())
    if not len(found) or not found[-1]:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros((0, LENGTHS)))
    idf = (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("text", kind="stable")
        # Every third text is for the limits, so that these aren't measured on what the centroids have seen.
        seen = texts["text"][np.arange(len(texts)) % 3 < 2]
        unseen = texts["text"][np.arange(len(texts)) % 3 == 2]
        counts = np.vstack([count_trigrams(pa.array(seen.iloc[i:i + 256], pa.string())) for i in range(0, len(seen), 256)])
        centres = cluster(_vectors(counts, idf), centroids)
        # Too few texts say nothing about how far others may be.
        limits = cosine_limits(unseen.tolist(), centres, idf) if len(unseen) >= 10 else np.zeros(LENGTHS)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centres), "limits": [limits] * len(centres)})

    # Copies of a text count once, as they do in the sample.
    distinct = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang_, n in sorted(counts.items()) for x in (lang_, min(1.0, sample / n))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    # Copies of one text are chosen together, however many there are; one of them is enough.
    fitted = (rows.where(chosen).distinct().groupBy("lang")
              .applyInPandas(fit, "lang string, centroid array<float>, limits array<double>").toPandas()
              .sort_values("lang", kind="stable"))
    return LanguageModel(fitted["lang"].tolist(), np.vstack(fitted["centroid"]).astype(np.float32), idf, np.vstack(fitted["limits"]))


def language_of(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """(lang_pred, score, rejected) of the texts in column ``text``; other columns of the table don't leave Spark for it."""
    shared = spark.sparkContext.broadcast(model)
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    @F.arrow_udf(result)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, centroids, idf, limits = shared.value
        names = pa.array([*languages, UNKNOWN], pa.string())
        for texts in batches:
            found = [pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))]
            for batch in _blocks([pa.record_batch({"text": texts})]):
                letters = pc.match_substring_regex(batch.column("text"), r"\p{L}").fill_null(False)
                known = letters.to_numpy(zero_copy_only=False) & bool(languages)
                nearest, score, limit = np.full(len(known), len(languages)), np.zeros(len(known)), np.zeros(len(known))
                if known.any():
                    counts = count_trigrams(batch.column("text"))
                    cosine = _vectors(counts, idf) @ centroids.T
                    nearest[known] = cosine.argmax(axis=1)[known]
                    score[known] = cosine.max(axis=1).clip(0, 1)[known]
                    limit[known] = limits[nearest[known], _length_class(counts)[known]]
                found.append(pa.StructArray.from_arrays([names.take(pa.array(nearest)), pa.array(score), pa.array(~known | (score < limit))], fields=list(found[0].type)))
            yield pa.concat_arrays(found)

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A text that
    is null or has no letter is ``und`` with score 0 and rejected. Ties go to
    the language first in alphabetical order.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), language_of(docs.sparkSession, text, model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document is kept from training: its id's checksum names the fold; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds of the labelled ones."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet"))
    model = fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id", 4, 2)))
    return (identify_languages(docs, model)
            .select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected"))
