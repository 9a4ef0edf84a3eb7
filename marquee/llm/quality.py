"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the bag has a label. Every passage is encoded from its bytes and words, a gated
attention network learns from the document labels how much each passage counts, and the score comes from
the weighted sum of the passage encodings. One bad stretch can thus sink a long document without being averaged away.

The model is fitted with NumPy on a bounded sample of labelled documents; scoring runs on the executors over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import text_bytes, words

PASSAGE_WORDS = 100
PASSAGES_AT_ONCE = 1_000
SCORED_PASSAGES = 16_384  # passages after which a group of texts is scored; bounds memory, not texts

# Bytes by kind: 26 letters of either case, each ASCII punctuation mark, and one kind each for digits, blanks,
# line breaks, bytes beyond ASCII and other control bytes.
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128)
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57))
_KIND = np.select(
    [_LETTER, _MARK, (_BYTE >= 48) & (_BYTE <= 57), (_BYTE == 32) | (_BYTE == 9), (_BYTE == 10) | (_BYTE == 13), _BYTE >= 128],
    [(_BYTE | 32) - 97, 25 + np.cumsum(_MARK), 58, 59, 60, 61],
    62,
)
# Coarser classes, counted in pairs of neighbours: small, capital, digit, blank, break, common mark, rare mark, other.
_CLASS = np.select(
    [_LETTER & (_BYTE >= 97), _LETTER, (_BYTE >= 48) & (_BYTE <= 57), (_BYTE == 32) | (_BYTE == 9), (_BYTE == 10) | (_BYTE == 13), np.isin(_BYTE, list(b".,;:'\"?!()-")), _MARK],
    range(7),
    7,
)
FEATURES = 63 + 64 + 5


def encode_passages(data: np.ndarray) -> np.ndarray:
    """Features of every passage of ``PASSAGE_WORDS`` words of one text, one row each; a text without words has a single row of zeros.

    Passages are encoded some at a time, so a long text needs little more memory than its words and features.
    """
    start, hashes = words(data)
    if len(hashes) == 0:
        return np.zeros((1, FEATURES), dtype=np.float32)
    cuts = np.append(start[::PASSAGE_WORDS], len(data))
    cuts[0] = 0
    total = len(cuts) - 1
    return np.concatenate([_encode_some(data, hashes, cuts, at, min(at + PASSAGES_AT_ONCE, total)) for at in range(0, total, PASSAGES_AT_ONCE)])


def _encode_some(data: np.ndarray, hashes: np.ndarray, cuts: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Features of the passages from ``begin`` to ``end``; the first byte and word of each also form a pair with those before them."""
    count, n = end - begin, len(hashes)
    cuts, before = cuts[begin : end + 1], int(begin > 0)
    length = np.diff(cuts)
    place = np.repeat(np.arange(count), length)
    kinds = np.bincount(place * 63 + _KIND[data[cuts[0] : cuts[-1]]], minlength=count * 63).reshape(count, 63)
    classes = _CLASS[data[cuts[0] - before : cuts[-1]]]
    pairs = np.bincount(place[1 - before :] * 64 + classes[:-1] * 8 + classes[1:], minlength=count * 64).reshape(count, 64)

    at = begin * PASSAGE_WORDS
    own = hashes[at : end * PASSAGE_WORDS]
    owner = np.arange(len(own)) // PASSAGE_WORDS
    n_words = np.bincount(owner, minlength=count)
    order = np.lexsort((own, owner))
    fresh = np.append(True, (np.diff(own[order]) != 0) | (np.diff(owner[order]) != 0))
    distinct = np.bincount(owner[order][fresh], minlength=count) / n_words
    same = hashes[max(at, 1) : at + len(own)] == hashes[max(at, 1) - 1 : at + len(own) - 1]
    again = np.bincount(owner[1 - before :][same], minlength=count) / n_words
    rest = np.column_stack((np.log1p(n_words), np.full(count, np.log1p(n)), np.log1p(length / n_words), distinct, again))
    return np.hstack((np.sqrt(kinds / length[:, None]), np.sqrt(pairs / length[:, None]), rest)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scoring layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Run the network over bags of encoded passages; ``first`` holds the row at which each bag begins."""
        w = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, s = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "bag": bag, "score": _sigmoid(z @ w["score"] + w["bias"][0])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, first)
        h, t, s, a, bag = f["h"], f["t"], f["s"], f["a"], f["bag"]
        error = (f["score"] - label) / len(label)
        dz = error[:, None] * w["score"]
        da = (h * dz[bag]).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, first)[bag])
        dg = de[:, None] * w["attend"]
        dt, ds = dg * s * (1 - t**2), dg * t * s * (1 - s)
        dh = (a[:, None] * dz[bag] + dt @ w["look"].T + ds @ w["gate"].T) * (1 - h**2)
        return {
            "encode": f["x"].T @ dh, "shift": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ ds,
            "attend": (t * s).T @ de, "score": f["z"].T @ error, "bias": np.array([error.sum()]),
        }

    def scorer(self):
        """A function from a text column to its score between 0 and 1."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            out, bags, held = [np.empty(0)], [], 0
            for i, data in enumerate(text_bytes(texts), 1):
                bags.append(encode_passages(data))
                held += len(bags[-1])
                if held >= SCORED_PASSAGES or len(bags) == 512 or i == len(texts):
                    first = np.cumsum([0, *map(len, bags[:-1])])
                    out.append(self.forward(np.concatenate(bags), first)["score"])
                    bags, held = [], 0
            return pa.array(np.concatenate(out))

        return score


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 32, epochs: int = 30, batch: int = 64, rate: float = 3e-3, seed: int = 1) -> AttentionModel:
    """Learn the model from encoded documents and their labels (0 or 1) with Adam. Without documents every score is 0.5."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), dtype=np.float32)
    shape = {"encode": (FEATURES, hidden), "shift": hidden, "look": (hidden, hidden), "gate": (hidden, hidden), "attend": hidden, "score": hidden, "bias": 1}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, {k: np.zeros(n) if k in ("shift", "bias") else rng.normal(0, np.atleast_1d(n)[0] ** -0.5, n) for k, n in shape.items()})
    if not bags:
        model.weights["score"][:] = 0
        return model
    slow, fast, step = {k: np.zeros(n) for k, n in shape.items()}, {k: np.zeros(n) for k, n in shape.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = [bags[i] for i in order[at : at + batch]]
            step += 1
            for k, g in model.gradients(np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])]), labels[order[at : at + batch]]).items():
                g = g + 1e-4 * model.weights[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.999 * fast[k] + 0.001 * g**2
                model.weights[k] -= rate * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = 6_000, max_bytes: int = 100_000_000) -> AttentionModel:
    """Fit the model on at most ``max_docs`` labelled documents, the first by a hash of their id.

    Of these, only the first whose texts hold ``max_bytes`` together are used, but at least one. Each is read as a whole.
    Labels are 0 or 1; rows without a label, an id or a document take no part, and an id labelled twice counts once.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = usable.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_docs)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(data).astype(np.float16).tobytes() for data in text_bytes(texts)], pa.binary())

    # At most max_docs ids and labels are sent to the executors.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    key = F.xxhash64("id")
    sizes = texts.groupBy(key.alias("key")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")).toArrow().sort_by("key")
    fitting = int((np.cumsum(sizes.column("size").to_numpy()) <= max_bytes).sum())
    if fitting < len(sizes):
        texts = texts.where(key <= sizes.column("key")[max(fitting - 1, 0)].as_py())
    table = texts.select("id", "label", encoded("text").alias("bag")).toArrow().sort_by("id")
    bags = [np.frombuffer(b, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for b in table.column("bag").to_pylist()]
    return fit(bags, table.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text in ``score_col`` (0 to 1, higher for label 1), replacing a column of that name.

    Null, empty and blank texts get the score of a document without words. Rows are neither dropped nor merged.
    """
    return docs.withColumn(score_col, model.scorer()(F.col(f"`{text_col}`").cast("string")))


def held_out(id_column: Column) -> Column:
    """A third of all documents, by the CRC-32 of the id as text, that never serves for training."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % 3 == 1
