"""SentencePiece encoding and decoding by joins with the table of pieces.

A text is cut into segments that no piece crosses: runs of letters or of other characters, with the blanks before them. Spark deals the
texts to tasks, and each task encodes the different segments of a batch together, as columns. All substrings up to the longest piece are
joined to the piece table, one character at a time; the matches are the edges of the segments' lattices. A fold then
takes each lattice to its pieces: by Viterbi's rule for unigram models, and by merging the best neighbours first for byte-pair
models, whose result isn't a best path. No text or id leaves its task, so nothing is shuffled or written down.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

BLANK = "▁"
#: Longer segments, such as encoded files in a text, take the library's own encoder: the fold costs the square of the length.
LONGEST_SEGMENT = 100
#: Segments whose lattices are held at once, and texts whose ids are.
BLOCK, ROWS = 10_000, 500


@dataclass(frozen=True)
class PieceTable:
    """Pieces of a vocabulary as rows (piece, id, score), the id of byte 0, and the kind of model: ``bpe`` or ``unigram``."""

    rows: tuple[tuple[str, int, float], ...]
    first_byte: int
    kind: str = "bpe"
    path: str | None = None

    @staticmethod
    def load(path: str, kind: str = "bpe") -> PieceTable:
        """Read a model with byte fallback and a leading blank whose pieces hold blanks only at their start."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        rows = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in plain)
        first = model.piece_to_id("<0x00>")
        if not model.is_byte(first) or model.piece_to_id("<0xFF>") != first + 255:
            raise ValueError(f"{path} has no byte pieces in a row")
        if any(BLANK in piece.lstrip(BLANK) for piece, _, _ in rows):
            raise ValueError(f"{path} has pieces that span words")
        if any("\n" in piece for piece, _, _ in rows):
            raise ValueError(f"{path} has pieces with line breaks")
        return PieceTable(rows, first, kind, path)

    @property
    def segments(self) -> str:
        """A pattern for the segments of a text, as short as the pieces allow."""
        if any(len({c.isalpha() for c in piece.lstrip(BLANK)}) > 1 for piece, _, _ in self.rows):
            return f"(?s){BLANK}*[^{BLANK}]+|{BLANK}+"
        return rf"(?s){BLANK}*\p{{L}}+|{BLANK}*[^{BLANK}\p{{L}}]+|{BLANK}+"

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), "piece string, id int, score double")


class Lattices:
    """Encodes many segments at once. Edges are a table with a row per character and a column per length, holding the piece's place or -1."""

    def __init__(self, table: PieceTable):
        begun = {"": 0}
        for piece, _, _ in table.rows:
            for end in range(1, len(piece) + 1):
                begun.setdefault(piece[:end], len(begun))
        # Each beginning of a piece is reached from the one before it by a character.
        steps = sorted((begun[text[:-1]] << 21 | ord(text[-1]), state) for text, state in begun.items() if text)
        self.keys, self.states = np.array(steps or [(-1, 0)], dtype=np.int64).T.copy()
        self.places = np.full(len(begun), -1, dtype=np.int32)
        self.places[[begun[piece] for piece, _, _ in table.rows]] = np.arange(len(table.rows))
        self.ids = np.array([i for _, i, _ in table.rows], dtype=np.int32)
        self.scores = np.array([*(score for _, _, score in table.rows), -np.inf])  # the last is that of no piece
        self.longest = max((len(piece) for piece, _, _ in table.rows), default=1)
        self.first_byte, self.fold = table.first_byte, self._merged if table.kind == "bpe" else self._best_paths

    def edges(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The pieces that start at each character; ``left`` has the characters from there to the segment's end."""
        edges = np.full((len(codes), self.longest + 1), -1, dtype=np.int32)
        at, state = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        for length in range(1, self.longest + 1):
            wanted = state << 21 | codes[at + length - 1]
            row = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[row] == wanted
            at, state = at[found], self.states[row[found]]
            edges[at, length] = self.places[state]
            more = left[at] > length
            at, state = at[more], state[more]
        return edges

    def _merged(self, edges: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each character, after merging the best neighbours of each segment, the first of equals, until none make a piece."""
        n = len(edges)
        cut, segment = np.ones(n, dtype=bool), np.repeat(np.arange(len(starts)), sizes)
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        inner = np.ones(n + 1, dtype=bool)
        inner[starts] = inner[n] = False
        score = np.full(n + 1, -np.inf)

        def rate(at: np.ndarray) -> None:
            length = after[at] - before[at]
            score[at] = np.where(length <= self.longest, self.scores[edges[before[at], np.minimum(length, self.longest)]], -np.inf)

        open_cuts = np.flatnonzero(inner)
        rate(open_cuts)
        while len(open_cuts):
            now, own = score[open_cuts], segment[open_cuts]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            best = np.repeat(np.maximum.reduceat(now, first), np.diff(first, append=len(own)))
            top = np.flatnonzero((now == best) & (best > -np.inf))
            gone = open_cuts[top[np.diff(own[top], prepend=-1) > 0]]
            cut[gone] = False
            a, b = before[gone], after[gone]
            after[a], before[b] = b, a
            rate(a[inner[a]])
            rate(b[inner[b]])
            open_cuts = open_cuts[(best > -np.inf) & cut[open_cuts]]
        return cut

    def _best_paths(self, edges: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether a piece of the best path starts at each character; of equal paths, the one with the longest last piece."""
        best, taken = np.zeros(len(edges)), np.ones(len(edges), dtype=np.int64)
        for step in range(max(sizes, default=0)):
            at = starts[sizes > step] + step
            best[at] = -np.inf
            for length in range(min(step + 1, self.longest), 0, -1):
                score = self.scores[edges[at - length + 1, length]]
                if length == 1:
                    score = np.maximum(score, -1e6)  # a character without a piece costs more than any path of pieces
                if length <= step:
                    score = score + best[at - length]
                better = score > best[at]
                best[at[better]], taken[at[better]] = score[better], length
        cut, at, left = np.zeros(len(edges), dtype=bool), starts + sizes - 1, sizes
        while len(at):
            length = taken[at]
            cut[at - length + 1] = True
            more = left > length
            at, left = (at - length)[more], (left - length)[more]
        return cut

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments in a row, and how many each has. No segment may be empty."""
        codes = np.frombuffer("".join(segments).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        sizes = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
        ends = np.cumsum(sizes)
        edges = self.edges(codes, np.repeat(ends, sizes) - np.arange(len(codes)))
        first = np.flatnonzero(self.fold(edges, ends - sizes, sizes))
        length = np.diff(first, append=len(codes))
        place, code = edges[first, length], codes[first]
        # A character without a piece is written as its bytes.
        width = np.where(place < 0, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        as_bytes = np.repeat(place < 0, width)
        ids = np.empty(len(as_bytes), dtype=np.int32)
        ids[~as_bytes] = self.ids[place[place >= 0]]
        ids[as_bytes] = np.frombuffer(code[place < 0].astype("<u4").tobytes().decode("utf-32-le").encode(), dtype=np.uint8).astype(np.int32) + self.first_byte
        return ids, np.add.reduceat(width, np.searchsorted(first, ends - sizes))


def _long_segments(path: str, segments: list[str]) -> list[list[int]]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    # The library puts a blank before every text. A segment's own first blank is left to it; one without gets a line break, which no piece holds, in between.
    added, texts = len(model.encode("\n")), [s.replace(BLANK, " ") for s in segments]
    return [model.encode(s[1:]) if s[0] == " " else model.encode("\n" + s)[added:] for s in texts]


def _encode_segments(lattices: Lattices, path: str | None, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of different segments, and where those of each segment start and how many they are."""
    long = pc.greater(pc.utf8_length(segments), LONGEST_SEGMENT).to_numpy(zero_copy_only=False) & bool(path)
    order, ids, sizes = [np.flatnonzero(~long), np.flatnonzero(long)], [np.empty(0, dtype=np.int32)], [np.empty(0, dtype=np.int64)]
    for at in range(0, len(order[0]), BLOCK):
        found = lattices.encode(segments.take(pa.array(order[0][at : at + BLOCK])).to_pylist())
        ids.append(found[0])
        sizes.append(found[1])
    if len(order[1]):
        others = _long_segments(path, segments.take(pa.array(order[1])).to_pylist())
        ids += [np.array(x, dtype=np.int32) for x in others]
        sizes.append(np.array([len(x) for x in others]))
    size, start, ordered = np.empty(len(segments), dtype=np.int64), np.empty(len(segments), dtype=np.int64), np.concatenate(sizes)
    size[np.concatenate(order)] = ordered
    start[np.concatenate(order)] = np.cumsum(ordered) - ordered
    return np.concatenate(ids), start, size


def _encode(lattices: Lattices, path: str | None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            segments = texts.flatten().dictionary_encode()
            ids, start, size = _encode_segments(lattices, path, segments.dictionary)
            places, bounds = segments.indices.to_numpy(), texts.offsets.to_numpy() - texts.offsets[0].as_py()
            for row in range(0, batch.num_rows, ROWS):
                ends = bounds[row : row + ROWS + 1]
                held = places[ends[0] : ends[-1]]
                until = np.concatenate(([0], np.cumsum(size[held])))
                taken = ids[np.repeat(start[held] - until[:-1], size[held]) + np.arange(until[-1])]
                lists = pa.ListArray.from_arrays(pa.array(until[ends - ends[0]], pa.int32()), pa.array(taken))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, ROWS).columns[:-1], lists], names=[*batch.schema.names[:-1], "ids"])

    return encode


def encode(docs: DataFrame, table: PieceTable, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The piece ids of every whole text: ``id_col``, the columns in ``keep`` and ``ids``.

    Null and empty texts have no ids. Rows that repeat an id, or have none, are encoded one by one. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    marked = F.when(text == "", "").otherwise(F.concat(F.lit(BLANK), F.replace(text, F.lit(" "), F.lit(BLANK))))
    kept = docs.select(*(F.col(f"`{c}`") for c in (id_col, *keep)), F.regexp_extract_all(marked, F.lit(table.segments), F.lit(0)).alias("ids"))
    schema = StructType([*kept.schema.fields[:-1], StructField("ids", ArrayType(IntegerType()))])
    return kept.mapInArrow(_encode(Lattices(table), table.path), schema)


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``encoded`` with the text of every row's ``ids`` in ``text``. A row without ids is the empty text; ids of control pieces write nothing."""
    spark = encoded.sparkSession
    hexed = table.frame(spark).select("id", F.hex(F.encode(F.replace("piece", F.lit(BLANK), F.lit(" ")), "UTF-8")).alias("hex"))
    raw = spark.range(256).select((F.col("id") + table.first_byte).cast("int").alias("id"), F.lpad(F.hex("id"), 2, "0").alias("hex"))
    # One array for the whole vocabulary, with the piece of id i at place i; control pieces leave gaps.
    places = hexed.unionByName(raw).join(spark.range(1 + max([table.first_byte + 255, *(i for _, i, _ in table.rows)])).select(F.col("id").cast("int")), "id", "right")
    by_id = places.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("hex", F.lit("")).alias("hex")))).alias("all")).select("all.hex")
    rows = encoded.withColumn("__by_id", by_id.scalar())
    text = F.decode(F.unhex(F.expr("array_join(transform(ids, i -> get(__by_id, i)), '')")), "UTF-8")
    # The first blank was added when encoding.
    return rows.withColumn("text", F.substring(text, 2, 2**31 - 1)).drop("__by_id")
