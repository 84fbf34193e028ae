"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams, most frequent first.  A
document gets such a list of its own; its language is the one whose profile has
those n-grams at the nearest ranks (the sum of how far each is out of place).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.codepoints import LETTER, class_table, code_points
from quarry.sources.tables import read_table

UNDETERMINED = "und"
PROFILE_SIZE = 400
PER_LANGUAGE = 1000


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the letters of ``text`` and their counts; words are parted by one space."""
    points = code_points(text.lower())
    letter = class_table()[points] == LETTER
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    one = np.concatenate(([32], np.where(letter, points, 32)[keep], [32])).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.unique(np.concatenate((one[one != 32], two, three)), return_counts=True)


def ranked_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams of ``text``, ties by their code."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranked n-grams of each language, laid out for comparing with all languages at once."""

    def __init__(self, ranked: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(ranked), size
        self.grams = np.array(sorted({g for grams in ranked.values() for g in grams}), np.int64)
        self.places = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for k, language in enumerate(self.languages):
            self.places[k, np.searchsorted(self.grams, ranked[language])] = np.arange(len(ranked[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = ranked_grams(text or "", self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        places = self.places[:, np.where(known, at, len(self.grams))]
        away = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(own))


def fit_profiles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                 per_language: int = PER_LANGUAGE, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from at most ``per_language`` labelled documents of each language, chosen by a hash of the id.

    Rows with a null text or language are left out.  Without labelled rows
    there are no profiles, and every prediction is ``und``.
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    chosen = labelled.select("id", "lang")
    for keys in (["lang", F.pmod(F.xxhash64("id"), F.lit(64))], ["lang"]):  # in two steps, so that a common language fills no task
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    sample = labelled.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for language, texts in rows.groupby("lang")["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    counted = sample.mapInPandas(count, "lang string, gram long, n long").repartition("lang", "gram").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = counted.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("place") <= size)
    ranked: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # size rows for each language
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked, size)


def predict_language(text: Column, profiles: Profiles) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, higher is nearer); ``und`` and 0 for texts that are null or have no letter.

    The whole text counts.  Of two languages at the same distance the first by name wins.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for null."""

    @F.pandas_udf("boolean")
    def look(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: bool((class_table()[code_points((t or "").lower())] == LETTER).any()), na_action=None).astype(bool)

    return look(text)


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document is kept from training: one fold in ``folds``, by the CRC of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def keep_identified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows of ``docs`` whose language can be told; columns stay as they are.

    Rows go that have no letter, or no n-gram in common with any language.  Where no row has a language to learn from, every row with a letter stays.
    """
    profiles = fit_profiles(docs, doc_id, text, lang)
    if not profiles.languages:
        return docs.where(has_letter(F.col(text)))
    return docs.where(predict_language(F.col(text), profiles)["score"] > 0)


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    out = F.coalesce(held_out(F.col("doc_id"), 4), F.lit(False))
    profiles = fit_profiles(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
