"""Quality of documents from good and bad lines.

A linear-chain conditional random field labels the lines of a document.  A line
is described by its own measures and those of its neighbours, and two lines in
a row tend to share a label.  The forward-backward pass gives each line's
chance of being good; their mean, weighted by line length, describes the
document, and a logistic curve fitted on the same sample turns it into a score.

The field is fitted on labelled documents, at most ``TRAINING_DOCUMENTS`` of
them; every line of such a document has the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.packed import NON_SPACE, RangeHasher, pack, slices, words
from logweave.llm.tables import read_table

TRAINING_DOCUMENTS = 4000
STEPS = 200
# Bytes of text measured at a time; their measures take many times as much memory.
TEXT_SLICE = 1 << 20
RIDGE = 1e-3

_CLASSES = np.zeros((5, 256), dtype=bool)
_CLASSES[0, 65:91] = True                                     # upper case
_CLASSES[1, [*range(97, 123), *range(128, 256)]] = True       # lower case and non-ASCII
_CLASSES[2, 48:58] = True                                     # digits
_CLASSES[3, [33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = True    # punctuation of prose
_CLASSES[4, 33:127] = ~_CLASSES[:4, 33:127].any(axis=0)       # other symbols


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line with text, its document's number and its length in bytes.

    Own measures: shares of the byte classes, mean word length, length, the
    share of words equal to the one before or two before, and of words that
    end in a symbol.  The neighbours' measures and a constant follow.
    """
    data, starts = pack(texts)
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(starts[:-1][starts[:-1] < starts[1:]], breaks + 1)
    begin = begin[begin < len(data)]
    if not len(begin):
        return np.zeros((0, 31)), np.zeros(0, np.int64), np.zeros(0)
    length = np.diff(np.r_[begin, len(data)]).astype(float)
    owner = np.searchsorted(starts, begin, "right") - 1
    shares = [np.add.reduceat(table[data], begin, dtype=np.int64) / length for table in _CLASSES]

    word, end, _ = words(data, starts, NON_SPACE)
    line = np.searchsorted(begin, word, "right") - 1
    count = np.bincount(line, minlength=len(begin))
    some = np.maximum(count, 1)
    hashes = RangeHasher(data)(word, end)
    repeats = np.zeros(len(word), dtype=bool)
    for back in (1, 2):
        repeats[back:] |= (hashes[back:] == hashes[:-back]) & (line[back:] == line[:-back])

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(line, weights=values, minlength=len(begin)) / some

    own = np.stack([*shares, np.minimum(per_word(end - word), 40) / 10, np.log1p(length) / 5, per_word(repeats),
                    per_word(_CLASSES[4][data[end - 1]]), per_word(data[end - 1] == 33)], axis=1)
    filled = count > 0
    own, owner, length = own[filled], owner[filled], length[filled]
    same = (owner[1:] == owner[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), owner, length


def _chains(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of each document, longest first."""
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(owner)])
    order = np.argsort(-count, kind="stable")
    return first[order], count[order]


def marginals(evidence: np.ndarray, link: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each line's chance of being good, by the forward-backward pass.

    ``evidence`` is the log-odds of good from the line's features; ``link``
    (2 x 2) scores neighbouring labels.  All documents advance together, one
    line at a time; in each step only documents with as many lines take part.
    """
    potential = np.stack([np.zeros(len(evidence)), evidence], axis=1)
    forward, backward = potential.copy(), np.zeros_like(potential)
    first, count = _chains(owner)
    rest = np.searchsorted(-count, -np.arange(1, (count.max() if len(count) else 0) + 1), "right")

    def total(scores: np.ndarray) -> np.ndarray:
        scores = np.logaddexp(scores[:, 0], scores[:, 1])
        return scores - scores.max(axis=1, keepdims=True)

    for k in range(1, len(rest)):
        at = first[:rest[k]] + k
        forward[at] += total(forward[at - 1][:, :, None] + link)
    for k in range(len(rest) - 1, 0, -1):
        at = first[:rest[k]] + k
        ahead = potential[at] + backward[at]
        backward[at - 1] = total(ahead[:, :, None] + link.T)
    both = forward + backward
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))


def _document_share(good: np.ndarray, owner: np.ndarray, length: np.ndarray, documents: int) -> np.ndarray:
    """Length-weighted mean of the lines' chances; one half for a document without lines."""
    weight = np.bincount(owner, weights=length, minlength=documents)
    share = np.bincount(owner, weights=good * length, minlength=documents)
    return np.where(weight > 0, share / np.maximum(weight, 1), 0.5)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * weight.sum() * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * weight.sum() * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of the field and of the final curve, from labelled texts.

    Starts from a plain regression on lines and climbs the likelihood of whole
    documents: for each weight, what the labels show less what the field
    expects.  Lines count by length within their document, documents alike.
    """
    # In slices, so that the texts' bytes are never all unfolded at once.
    parts, done = [], 0
    for batch in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", TEXT_SLICE):
        features, owner, length = line_features(batch.column("text"))
        parts.append((features, owner + done, length))
        done += batch.num_rows
    features, owner, length = map(np.concatenate, zip(*parts or [line_features(texts)]))
    good = labels[owner].astype(float)
    weight = length / np.maximum(np.bincount(owner, weights=length, minlength=len(labels)), 1)[owner]
    scale = np.maximum(np.abs(features).max(axis=0), 1e-6) if len(features) else np.ones(features.shape[1])
    w = _fit_logistic(features / scale, good, weight)
    link = np.zeros((2, 2))
    pairs = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    for step in range(STEPS if len(pairs) else 0):
        chance = marginals(features / scale @ w, link, owner)
        rate = 0.5 / (1 + step / 50)
        w += rate * ((features / scale * weight[:, None]).T @ (good - chance) / max(weight.sum(), 1) - RIDGE * w)
        # Neighbours' joint chance, given the evidence of both lines.
        joint = np.stack([1 - chance[pairs - 1], chance[pairs - 1]], 1)[:, :, None] * np.stack(
            [1 - chance[pairs], chance[pairs]], 1)[:, None, :] * np.exp(link)
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        seen = np.array([[np.sum((good[pairs - 1] == a) & (good[pairs] == b)) for b in (0, 1)] for a in (0, 1)])
        link += rate * ((seen - joint.sum(axis=0)) / len(pairs) - 0.1 * link)
    share = _document_share(marginals(features / scale @ w, link, owner), owner, length, len(labels))
    curve = _fit_logistic(np.stack([share, np.ones(len(share))], 1), labels.astype(float), np.ones(len(labels)), 1e-6)
    return {"weights": w / scale, "link": link, "curve": curve}


def score_texts(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row.

    A null text, or one without words, gets the score of a document about
    which nothing is known.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, TEXT_SLICE):
            features, owner, length = line_features(batch.column(text_col))
            share = _document_share(marginals(features @ model["weights"], model["link"], owner),
                                    owner, length, batch.num_rows)
            values = 1 / (1 + np.exp(-(share * model["curve"][0] + model["curve"][1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*names, "score"])

    names = [f"c{k}" if c != text_col else text_col for k, c in enumerate(docs.columns)]
    fields = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    scored = docs.toDF(*names).mapInArrow(score, f"{fields}, score double")
    return scored.toDF(*(c if c != "score" else "_score" for c in docs.columns), "score").drop("_score")


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept for testing: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fit on labelled ``docs`` outside the held-out third, at most ``documents`` of them.

    The sample is the labelled documents with the smallest hashes of their id.
    Rows without text or label are left out.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .orderBy("doc_id", F.xxhash64("text")).toArrow())
    texts = sample.column("text").combine_chunks()
    return fit(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts,
               sample.column("quality").to_numpy().astype(np.int64))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, fitted on its ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
