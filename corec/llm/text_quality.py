"""A quality score for documents, learned from labelled ones.

Each text becomes a row of statistics: character classes, word lengths, and how much it
repeats itself. Boosted trees learn from them what the labels mark. Nothing but the text
enters a score, so documents without a label, or of a new source, are scored alike.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.histogram_trees import HistogramTrees
from corec.llm.rows import map_rows
from corec.plans.common import Stages

#: Most labelled documents that a model learns from; more are left out by the hash of their ids.
TRAINING_ROWS = 20_000
#: Characters whose shares of a text are features.
CHARACTER_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t\v\f\r", "line breaks": b"\n", "stops": b".,;:",
    "calls": b"!?", "marks": b"#*$%&@^~=+_", "bars": b"|/\\<>", "brackets": b"()[]{}", "quotes": b"\"'`", "beyond ASCII": bytes(range(128, 256)),
}
_GROUP_OF = np.full(256, len(CHARACTER_GROUPS))
for _number, _characters in enumerate(CHARACTER_GROUPS.values()):
    _GROUP_OF[list(_characters)] = _number


def statistics(text: str | None) -> list[float]:
    """The features of a text; a null text has those of an empty one."""
    data = (text or "").encode(errors="replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, n, pairs = max(len(data), 1), max(len(words), 1), max(len(words) - 1, 1)
    groups = np.bincount(_GROUP_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(CHARACTER_GROUPS) + 1)
    common = Counter(words).most_common(1)[0][1] if words else 0
    return [*(groups[:-1] / size).tolist(), float(np.log1p(len(words))), sum(map(len, words)) / n, max(map(len, words), default=0) / size,
            len(set(words)) / n, common / n, sum(map(eq, words, words[1:])) / pairs, len(set(zip(words, words[1:]))) / pairs,
            len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1)]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, features) of every row."""
    return map_rows(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")),
                    lambda: lambda doc_id, text: (doc_id, statistics(text)), "doc_id long, features array<double>")


def train(measured: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> HistogramTrees:
    """Learn from (doc_id, label) rows with label 0 or 1 and the features of their documents.

    At most ``most`` labelled ids are used, those whose hashes come first, so the choice does
    not depend on the order of the rows. Other labels are ignored. An id that is labelled
    twice counts once, with its lower label.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = measured.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("features", "label")).alias("row"))
    rows = found.orderBy("doc_id").select("row.*").toArrow()
    return HistogramTrees().fit(_matrix(rows["features"].combine_chunks()), rows["label"].to_numpy().astype(float))


def _matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1 if len(features) else 0)


def score(measured: DataFrame, model: HistogramTrees) -> DataFrame:
    """(doc_id, score): how likely each document has label 1."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_matrix(batch["features"])))], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from 0 to 1, by a model learned from ``labels``.

    Texts are measured once, whole, and stored as features. Null and empty texts get the
    score of an empty text, repeated rows equal scores, and other columns are ignored.
    """
    measured = Stages(docs.sparkSession, "text_quality").store(measure(docs, id_col, text_col))
    return score(measured, train(measured, labels))
