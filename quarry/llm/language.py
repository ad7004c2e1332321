"""Language identification in two steps: the family first, then the language within it.

Texts become square roots of hashed letter-trigram frequencies.  Linear support vector machines,
one for each family against the rest, choose the family.  Within it, one machine for each pair of
languages votes, which separates close relatives better than one decision over all languages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block, map_blocks
from quarry.sources.tables import read_table

WIDTH = 2048
ROWS_AT_ONCE = 500
UNKNOWN = "und"

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
_FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes.split()}

# ASCII letters in lower case and all bytes of other letters; everything else is a gap
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_features(block: Block) -> np.ndarray:
    """One line of WIDTH numbers of length 1 for each text (zeros if it has no letters)."""
    codes = _LETTERS[block.data]
    out = np.zeros((block.n, WIDTH), np.float32)
    if len(codes) < 3:
        return out
    slots = (codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(2654435) + codes[2:] * np.uint32(97)) * np.uint32(2654435761)
    slots = (slots >> np.uint32(21)).astype(np.int64)
    gaps = (codes[:-2] == 32) & (codes[1:-1] == 32)
    last = np.concatenate([block.limits[1:] - 1, block.limits[1:] - 2])  # these reach into the next text
    gaps[last[(last >= 0) & (last < len(gaps))]] = True
    for at in range(0, block.n, ROWS_AT_ONCE):
        end = min(at + ROWS_AT_ONCE, block.n)
        a, b = block.limits[at], max(block.limits[at], min(block.limits[end], len(slots)))
        rows = np.repeat(np.arange(end - at), np.diff(np.minimum(block.limits[at : end + 1], b)))
        counts = np.bincount((rows * WIDTH + slots[a:b])[~gaps[a:b]], minlength=(end - at) * WIDTH)
        part = np.sqrt(counts.reshape(end - at, WIDTH))
        out[at:end] = part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 200, strength: float = 1e-4) -> np.ndarray:
    """Weights and intercept of a linear machine with squared hinge loss (accelerated gradient steps)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (2 * 2 + strength))  # rows have length sqrt(2), their weights add up to 1
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (strength * ahead - 2 * (x.T @ (balance * y * short)))
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    """Machines for families and for pairs of languages, each a line of ``weights``."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, WIDTH + 1), np.float32))

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        families: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            families.setdefault(_FAMILY_OF.get(lang.lower()[:2], lang), []).append(lang)
        model, lines = cls(families), []
        if len(families) > 1:
            lines += [fit_svm(x, np.isin(langs, members)) for members in families.values()]
        for members in families.values():
            for a, b in combinations(members, 2):
                model.pairs.append((a, b))
                both = np.isin(langs, [a, b])
                lines.append(fit_svm(x[both], langs[both] == a))
        if lines:
            model.weights = np.array(lines, np.float32)
        return model

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each line and a confidence from 0 to 1."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-3 * margins))
        names = list(self.families)
        chosen, score = np.zeros(len(x), int), np.ones(len(x))
        if len(names) > 1:
            chosen = margins[:, : len(names)].argmax(axis=1)
            score = sure[np.arange(len(x)), chosen]
        skip = len(names) if len(names) > 1 else 0
        out = np.empty(len(x), object)
        for k, members in enumerate(self.families.values()):
            mine = chosen == k
            votes = np.zeros((mine.sum(), len(members)))
            for j, (a, b) in enumerate(self.pairs, skip):
                if a in members:
                    p = sure[mine, j]
                    votes[:, members.index(a)] += p + (p >= 0.5)
                    votes[:, members.index(b)] += 1 - p + (p < 0.5)
            best = votes.argmax(axis=1)
            out[mine] = np.array(members, object)[best]
            if len(members) > 1:
                score[mine] *= np.maximum(0, votes.max(axis=1) / (len(members) - 1) - 1)
        return list(out), score


def fit_language_model(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                       texts_per_language: int = 600, most_texts: int = 40_000) -> LanguageModel | None:
    """Learn from about ``texts_per_language`` whole texts of every language that has a label.

    With very many languages each gets fewer, so that there are about ``most_texts`` in all.
    The sample is drawn by a hash of ``key``, so it is the same in every run.  Without any
    labelled text with letters, there is no model.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = labelled.groupBy(lang).count().collect()
    if not counts:
        return None
    texts_per_language = min(texts_per_language, max(5, most_texts // len(counts)))
    shares = labelled.sparkSession.createDataFrame(
        [(name, min(1.0, texts_per_language / n)) for name, n in counts], "of_lang string, share double")
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    sample = sample.join(F.broadcast(shares), F.col("lang") == F.col("of_lang")).where("draw < share").select("lang", "text")
    sample = sample.limit(2 * texts_per_language * len(counts))

    def features(block: Block) -> tuple[None, list]:
        x = trigram_features(block)
        return None, [[line.tobytes() for line in x]]

    rows = map_blocks(sample, "text", ["lang"], "x binary", features).toArrow()
    if not rows.num_rows:
        return None
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, WIDTH)
    order = np.lexsort((x[:, 0], x[:, 1], x[:, 2], np.array(rows["lang"].to_pylist())))
    return LanguageModel.fit(x[order], np.array(rows["lang"].to_pylist(), object)[order])


def predict_language(docs: DataFrame, model: LanguageModel | None, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there is no model.
    """
    letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    docs = docs.select(*keep, letters.alias("known_text"))

    def predict(block: Block) -> tuple[None, list]:
        x = trigram_features(block)
        names, score = model.predict(x) if model else ([UNKNOWN] * block.n, np.zeros(block.n))
        empty = np.diff(block.limits) == 0
        names = [UNKNOWN if e else n for n, e in zip(names, empty, strict=True)]
        return None, [pa.array(names, pa.string()), np.where(empty, 0.0, np.clip(score, 0, 1))]

    return map_blocks(docs, "known_text", keep, "lang_pred string, score double", predict)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them are never learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = fit_language_model(docs.where("not held_out and doc_id is not null"))
    return predict_language(docs, model, ["doc_id", "held_out"])
