"""Language of a text: its family first, then the language within the family.

Texts become frequencies of hashed byte trigrams of their letters. Linear
support vector machines decide, one for each two families and one for each two
languages of a family; the side with most wins is chosen. As a trigram's weight
does not depend on its place, a text of any length is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled
from keelson.llm.textscan import Scan, slices

# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "ro", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FEATURE_BITS = 13
# Most training texts of each language.
TRAINING_TEXTS = 400
UNKNOWN = "und"

_IS_GAP = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams at every byte of the texts, which of them count, and the texts' bounds."""
    scan = Scan(pc.utf8_lower(texts))
    data = np.where(_IS_GAP[scan.data], 32, scan.data).astype(np.uint32)
    data = np.concatenate([data, np.full(2, 32, np.uint32)])
    joined = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    hashed = (joined * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    # Those that reach into the next text, or into a run of gaps, say nothing.
    counts = ~((data[:-2] == 32) & (data[1:-1] == 32))
    for back in (1, 2):
        at = scan.offsets[1:] - back
        counts[at[at >= 0]] = False
    return hashed, counts, scan.offsets


def _profiles(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and trigram frequencies, scaled to length one, of the few texts in ``texts(lang, text)``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(1)):
                hashed, counts, offsets = trigrams(part)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = np.bincount(hashed[a:b][counts[a:b]], minlength=1 << FEATURE_BITS)
                    own = (own / max(1e-9, np.linalg.norm(own))).astype(np.float16)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row + i, 1), pa.array([own.tobytes()], pa.binary())], ["lang", "profile"])

    rows = texts.mapInArrow(profile, "lang string, profile binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.profile)))
    shape = (len(rows), 1 << FEATURE_BITS)
    return [r.lang for r in rows], np.frombuffer(b"".join(bytes(r.profile) for r in rows), np.float16).astype(np.float32).reshape(shape)


def support_vector_machine(rows: np.ndarray, sides: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the squared hinge loss of ``sides`` (1 or -1), each side weighing the same."""
    weight = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(np.float32)
    weights = last = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # gradient descent with Nesterov's momentum; rows have length one
        ahead = weights + step / (step + 3) * (weights - last)
        short = np.maximum(0, 1 - sides * (rows @ ahead))
        last, weights = weights, ahead + 0.5 * (rows.T @ (2 * weight * short * sides) - penalty * ahead)
    return weights


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, languages: list[str], rows: np.ndarray):
        self.languages = sorted(set(languages))
        self.families = sorted({family(x) for x in self.languages})
        self.duels: list[tuple[str, str]] = []
        weights = []
        names = np.array(languages)
        kinds = np.array([family(x) for x in languages])
        for labels, options in [(kinds, self.families), *((names, [x for x in self.languages if family(x) == f]) for f in self.families)]:
            for one, two in combinations(options, 2):
                own = (labels == one) | (labels == two)
                weights.append(support_vector_machine(rows[own], np.where(labels[own] == one, 1, -1).astype(np.float32)))
                self.duels.append((one, two))
        self.weights = np.array(weights, np.float32).reshape(len(weights), 1 << FEATURE_BITS)
        # Frequencies that sum to one are shorter than those of length one, by this on average.
        self.scale = float(np.mean(rows.sum(axis=1))) if len(rows) else 1.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each text of a slice."""
        hashed, counts, offsets = trigrams(texts)
        per_text = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[offsets])
        total = np.maximum(1, per_text(counts))
        margins = {duel: self.scale * per_text(w[hashed] * counts) / total for duel, w in zip(self.duels, self.weights, strict=True)}
        kinds, sure = self._winners(self.families, margins, len(texts))
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for name in self.families:
            members = [x for x in self.languages if family(x) == name]
            language, own = self._winners(members, margins, len(texts))
            at = kinds == name
            found[at], score[at] = language[at], (sure * own)[at]
        return found, score

    @staticmethod
    def _winners(options: list[str], margins: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The option with most wins for each text, and its mean confidence; of equals, the one with larger margins."""
        if not options:
            return np.full(size, UNKNOWN, object), np.zeros(size)
        wins, sure = np.zeros((len(options), size)), np.zeros((len(options), size))
        for (i, one), (k, two) in combinations(enumerate(options), 2):
            chance = 1 / (1 + np.exp(-4 * np.clip(margins[one, two], -20, 20)))
            wins[i], wins[k] = wins[i] + (chance >= 0.5), wins[k] + (chance < 0.5)
            sure[i], sure[k] = sure[i] + chance, sure[k] + 1 - chance
        best = np.argmax(wins + sure / (len(options) + 1), axis=0)
        return np.array(options, object)[best], sure[best, np.arange(size)] / (len(options) - 1) if len(options) > 1 else np.ones(size)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", most_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from at most ``most_texts`` texts of each language, chosen by a hash of their ids; rows with nulls are left out."""
    known = docs.where(column(text).isNotNull() & column(lang).isNotNull())
    known = known.select(column(doc_id).alias("doc_id"), column(lang).alias("lang"), column(text).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # As many ids as languages times most_texts, so the join below may copy them everywhere.
    chosen = settled(known.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= most_texts).select("doc_id").distinct())
    return LanguageModel(*_profiles(known.join(F.broadcast(chosen), "doc_id").select("lang", "text")))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every row; ``und`` and 0 for null text, text without a letter, or a model without languages."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(1)):
                found, score = model.predict(part)
                letters = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
                found[~letters], score[~letters] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), pa.array(found, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every stored document, learned from four fifths of them."""
    docs = documents(spark, source)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
