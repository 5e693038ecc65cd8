"""Language identification in two steps: the family first, then the language.

Linear support vector machines, one for each pair, tell families apart, and
within the family found they tell its languages apart.  So a machine for close
relatives spends all its weights on what separates those two.  Texts are seen as
frequencies of hashed three-byte sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import text_slices
from shelfwise.session import cut_lineage
from shelfwise.sources.tables import read_table

# Families by language code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi ur bn mr ne pa gu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
FEATURES = 1 << 13
TRAINING_TEXTS = 500  # expected number of training texts per language
PREDICTION_SCHEMA = "lang_pred string, score double"

has_letter = regex.compile(r"\p{L}").search
# ASCII letters in lower case, other ASCII signs as blanks, other bytes as they are.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def features(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed three-byte
    sequences, so that every row has length 1."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer(b" " + text.encode().translate(LETTERS) + b"  ", np.uint8).astype(np.uint32)
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hashed = grams * np.uint32(2654435761) >> np.uint32(32 - 13)
        row[:] = np.sqrt(np.bincount(hashed, minlength=FEATURES) / len(hashed))
    return rows


class Duel(NamedTuple):
    """A linear machine for two classes: positive margins speak for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    languages: dict[str, list[str]]  # by family
    duels: list[Duel]

    def choose(self, rows: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each row the class that wins most duels, then wins them most
        clearly, and how sure its least sure duel is."""
        sure = np.ones((len(rows), len(classes), len(classes)))
        for duel in self.duels:
            if duel.first in classes and duel.second in classes:
                a, b = classes.index(duel.first), classes.index(duel.second)
                sure[:, a, b] = 1 / (1 + np.exp(-2 * (rows @ duel.weights + duel.intercept)))
                sure[:, b, a] = 1 - sure[:, a, b]
        best = ((sure > 0.5).sum(2) + sure.mean(2)).argmax(1)
        return best, sure.min(2)[np.arange(len(rows)), best]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; a text without a letter is
        undetermined, with score 0."""
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if has_letter(text)] if self.languages else []
        rows = features([texts[i] for i in known])
        families = list(self.languages)
        best, sure = self.choose(rows, families) if known else (np.empty(0), np.empty(0))
        for k, family in enumerate(families):
            at = np.flatnonzero(best == k)
            if len(at):
                language, within = self.choose(rows[at], self.languages[family])
                for i, j, score in zip(at, language, np.minimum(sure[at], within)):
                    found[known[i]], scores[known[i]] = self.languages[family][j], float(score)
        return found, scores


def fit_languages(
    labelled: DataFrame, families: Mapping[str, str] = FAMILY_OF, texts_per_language: int = TRAINING_TEXTS
) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``.

    About ``texts_per_language`` whole texts of each language are used, chosen
    by a hash of their ids; rows without a language or a letter are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = defaultdict(list)
    for code in sorted(counts):
        languages[families.get(code, code)].append(code)
    if not counts:
        return LanguageModel({}, [])

    share = F.create_map(*[F.lit(x) for code, n in counts.items() for x in (code, texts_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.where(draw < share[F.col("lang")]).select("lang", "text")

    def extract(batches):
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            at = 0
            for part in text_slices(texts):
                rows = pa.array(list(features(part)), pa.list_(pa.float32()))
                yield pa.record_batch([pa.array(langs[at : at + len(part)]), rows], names=["lang", "row"])
                at += len(part)

    family = F.create_map(*[F.lit(x) for name, codes in languages.items() for code in codes for x in (code, name)])
    rows = cut_lineage(sample.mapInArrow(extract, "lang string, row array<float>"), "languages")
    rows = rows.select("lang", family[F.col("lang")].alias("family"), array_to_vector(F.col("row").cast("array<double>")).alias("features"))

    def duel(kind: str, first: str, second: str) -> Duel:
        pair = rows.where(F.col(kind).isin(first, second)).withColumn("label", (F.col(kind) == first).cast("double"))
        model = LinearSVC(maxIter=50, regParam=1e-4, standardization=False).fit(pair)
        return Duel(first, second, model.coefficients.toArray().astype(np.float32), model.intercept)

    duels = [duel("family", a, b) for a, b in combinations(languages, 2)]
    duels += [duel("lang", a, b) for codes in languages.values() for a, b in combinations(codes, 2)]
    return LanguageModel(dict(languages), duels)


def identify(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score`` for the whole text of each row.
    A null text is undetermined.  Columns of these names are replaced."""
    rows = texts.drop("lang_pred", "score")
    at = rows.columns.index(text)

    def predict(batches):
        for batch in batches:
            found, scores = [], []
            for part in text_slices(batch.column(at).to_pylist()):
                for kept, new in zip((found, scores), model.predict(part)):
                    kept.extend(new)
            yield pa.record_batch(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a third of them, by CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document of ``documents`` after learning
    from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(docs["doc_id"])))
    rows = identify(docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score")
