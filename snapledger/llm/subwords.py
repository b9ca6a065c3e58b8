"""SentencePiece encoding with seeded merge dropout, and decoding.

A text is split into characters, and neighbouring pieces are merged in order
of the model's scores.  With dropout a keyed hash decides for every merge whether
it is skipped, so a word is split differently from place to place,
row to row and seed to seed, while decoding always gives the text back.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise, repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, saved, text_or_empty
from snapledger.session import checked_broadcast

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT, SEED = 0.1, 17
# Hashes of repeated rows that are broadcast, at most (16 MB); more are joined by shuffle.
MOST_HASHES = 2_000_000
# Parts of fewer characters are merged side by side, as columns of a matrix: those of at most
# COLUMN characters in one, and longer ones in another.  Fewer than FEW longer ones are merged
# in a plain list each, which is quicker than an agenda.
SHORT_PART, COLUMN, FEW = 50, 16, 50
# Parts merged side by side, so that they fit a processor's cache, and characters of texts
# encoded together, about.
PARTS, CHARACTERS = 8_000, 1_000_000
# Random places tried for the pairs of a piece before the table of pairs grows.
TRIES = 1_000
# Cost of a pair that doesn't merge.
NEVER = 1 << 62


class MergeTable:
    """Pieces and characters as numbers, and what each pair of them merges to.

    The pairs of one left number lie in ``merged`` from its ``offset`` on, at the places of
    their right numbers.  Pairs of several left numbers are interleaved, so ``left`` tells
    whose pair a place holds.
    """

    def __init__(self, costs: dict[str, float]):
        names = list(dict.fromkeys([*costs, *"".join(costs)]))
        self.numbers = numbers = {name: i for i, name in enumerate(names)}
        # Numbers of an unknown character, of the border of a part, and of a place whose
        # character belongs to the piece before it.
        self.other, self.border, self.gone = range(len(names), len(names) + 3)
        self.characters = np.full(0x110000, self.other, np.int32)
        for name, i in numbers.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        ranks = {cost: i for i, cost in enumerate(sorted(set(costs.values())))}
        rows: dict[int, list[tuple[int, int]]] = {}
        for name, cost in costs.items():
            for i in range(1, len(name)):
                a, b = numbers.get(name[:i]), numbers.get(name[i:])
                if a is not None and b is not None:
                    rows.setdefault(a, []).append((b, ranks[cost] << 32 | numbers[name]))
        self.offset = np.zeros(len(names) + 3, np.int64)
        size = 8 * len(names) + 4 * sum(map(len, rows.values()))
        self.left = np.full(size + len(self.offset), -1, np.int32)
        self.merged = np.full(len(self.left), NEVER)
        tries = np.random.default_rng(0)
        for a, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            right, merged = np.array(row).T
            offset = 0
            for _ in range(TRIES):
                if (self.left[offset + right] < 0).all():
                    break
                offset = int(tries.integers(size))
            else:  # no gap fits, so the pairs go behind all others
                offset = len(self.left)
                size = offset + 1
                self.left = np.append(self.left, np.full(len(self.offset), -1, np.int32))
                self.merged = np.append(self.merged, np.full(len(self.offset), NEVER))
            self.offset[a] = offset
            self.left[offset + right], self.merged[offset + right] = a, merged

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the score, times 2**32, plus number of what each pair merges to, or NEVER."""
        place = self.offset[left] + right
        return np.where(self.left[place] == left, self.merged[place], NEVER)


@lru_cache(maxsize=2)
def merge_table(costs: tuple[tuple[str, float], ...]) -> MergeTable:
    """One table for all encoders of a model."""
    return MergeTable(dict(costs))


class PieceCodec:
    """Encoder and decoder of a SentencePiece model of the merge type with byte fallback."""

    def __init__(self, pieces: Sequence[tuple[str, float]], dropout: float = 0.0, seed: int = 0):
        self.ids = {p: i for i, (p, _) in enumerate(pieces) if not re.fullmatch("<.*>", p)}
        self.costs = {p: -pieces[i][1] for p, i in self.ids.items()}
        names = {p: i for i, (p, _) in enumerate(pieces)}
        self.bytes = [names[f"<0x{b:02X}>"] for b in range(256)]
        self.content = [p.encode() if p in self.ids else b"" for p, _ in pieces]
        for b, i in enumerate(self.bytes):
            self.content[i] = bytes([b])
        self.limit, self.seed = round(dropout * 65536), seed
        self.table = merge_table(tuple(self.costs.items()))
        # Piece ids by number: -1 for characters that become byte pieces, -2 for no piece.
        self.piece_ids = np.array([self.ids.get(p, -1) for p in self.table.numbers] + [-1, -2, -2],
                                  np.int32)

    def skipped(self, key: int | np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """Whether each of the first ``n`` merges tried at each of ``places`` is skipped.

        A keyed hash of the place and four merges gives 16 bits for each of them.
        ``key`` is one for all places or one for each.
        """
        start = np.uint64(key) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = start[:, None] + np.arange(-(-n // 4), dtype=np.uint64) * np.uint64(
            0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
        return mixed.view(np.uint16)[:, :n] < self.limit

    def encode(self, text: str, key: int | str = 0) -> array:
        """Piece ids of ``text``; every ``key`` skips other merges."""
        return array("i", self.encode_all([text], [key])[0].tobytes())

    def encode_all(self, texts: Sequence[str],
                   keys: Sequence[int | str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all ``texts``, one after the other, and where those of each text end."""
        whole = "".join(" " + text for text in texts if text)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 if text else 0 for text in texts])
        # No piece of the model has a blank after another character, or holds a line end, so
        # that a part begins at each line end, after it, and at the first of several blanks.
        blank, line = codes == ord(" "), codes == ord("\n")
        begins = line.copy()
        begins[1:] |= line[:-1] | blank[1:] & ~blank[:-1]
        begins[np.append(0, ends[:-1])[np.diff(ends, prepend=0) > 0]] = True
        starts = np.append(np.flatnonzero(begins), len(codes))
        counts = np.diff(np.searchsorted(starts[:-1], ends), prepend=0)
        places = np.arange(len(starts) - 1) - np.repeat(np.cumsum(counts) - counts, counts)
        numbers = np.repeat(np.array([int.from_bytes(blake2b(
            f"{self.seed}/{key}".encode(), digest_size=8).digest()) for key in keys], np.uint64),
            counts)
        found = np.empty(len(codes), np.int32)
        for i in range(0, len(places), PARTS):
            some = starts[i:i + PARTS + 1]
            found[some[0]:some[-1]] = self.merge_parts(
                codes[some[0]:some[-1]], some - some[0], numbers[i:i + PARTS], places[i:i + PARTS])
        ids = self.piece_ids[found]
        sizes = (ids > -2).astype(np.int64)
        other = ids == -1
        if other.any():
            rare = codes[other]
            sizes[other] += (rare > 0x7F).astype(int) + (rare > 0x7FF) + (rare > 0xFFFF)
            in_bytes = np.repeat(other, sizes)
            ids = np.repeat(ids, sizes)
            ids[in_bytes] = np.array(self.bytes, np.int32)[np.frombuffer(
                rare.tobytes().decode("utf-32-le").encode(), np.uint8)]
        else:
            ids = ids[ids > -2]
        return ids, np.append(0, np.cumsum(sizes))[ends]

    def merge_parts(self, codes: np.ndarray, starts: np.ndarray, keys: np.ndarray,
                    places: np.ndarray) -> np.ndarray:
        """Number of the piece that begins at each of ``codes``, or that none does.

        Each part between two ``starts`` is merged on its own.
        """
        table, lengths = self.table, np.diff(starts)
        # A border stands before and after each part.
        borders = starts + np.arange(len(starts))
        spots = np.arange(len(codes)) + np.repeat(np.arange(1, len(starts)), lengths)
        row = np.full(borders[-1] + 1, table.border, np.int32)
        row[spots] = table.characters[codes]
        alone = lengths >= SHORT_PART
        for least, most in ((2, COLUMN), (COLUMN + 1, SHORT_PART - 1)):
            some = (lengths >= least) & (lengths <= most)
            if least > COLUMN and some.sum() < FEW:
                alone |= some
            else:
                self.merge_columns(row, borders[:-1][some], lengths[some],
                                   self.skipped(keys[some], places[some], 3 * most))
        for i in np.flatnonzero(alone):
            text = codes[starts[i]:starts[i + 1]].tobytes().decode("utf-32-le")
            skips = self.skipped(keys[i], places[i:i + 1], 3 * len(text))[0]
            if len(text) < SHORT_PART:
                pieces, _ = self.merge_short(text, int.from_bytes(
                    np.packbits(skips, bitorder="little").tobytes(), "little"))
            else:
                pieces = self.merge_long(text, skips.tobytes())
            begins = borders[i] + 1 + np.cumsum([0, *map(len, pieces)])
            row[begins[0]:begins[-1]] = table.gone
            row[begins[:-1]] = [table.numbers.get(piece, table.other) for piece in pieces]
        return row[spots]

    def merge_columns(self, row: np.ndarray, borders: np.ndarray, lengths: np.ndarray,
                      skips: np.ndarray) -> None:
        """The same as ``merge_long`` for many parts, trying one merge in all of them at once.

        The parts stand in ``row`` behind ``borders`` and are merged in place.
        ``skips`` has a row for each part.
        """
        find, n = self.table.find, len(borders)
        after, before = np.arange(1, len(row) + 1), np.arange(-1, len(row) - 1)
        # A row for each place in a part and a column for each part.  A cost holds the rank of
        # the score, the place and the merged piece, so that the least one is merged first.
        height = lengths.max(initial=0) + 1
        costs = np.full(height * n, NEVER)
        column = np.repeat(np.arange(n), lengths)
        step = np.arange(1, len(column) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        here = borders[column] + step
        costs[step * n + column] = find(row[here], row[here + 1]) | step << 24
        chosen = np.arange(n)
        for skip in skips.T.copy():
            least = costs.reshape(height, n).min(axis=0)
            live = np.flatnonzero(least < NEVER)
            if not len(live):
                break
            if len(live) < n:
                costs = costs.reshape(height, n).take(live, axis=1).ravel()
                borders, chosen, least, n = borders[live], chosen[live], least[live], len(live)
            costs[(least >> 24 & 255) * n + np.arange(n)] = NEVER
            go = np.flatnonzero(~skip[chosen])
            least, border = least[go], borders[go]
            here, merged = border + (least >> 24 & 255), least & 0xFFFFFF
            right, left = after[here], before[here]
            end = after[right]
            row[here], row[right] = merged, self.table.gone
            after[here], before[end] = end, here
            costs[(right - border) * n + go] = NEVER
            costs[(here - border) * n + go] = find(merged, row[end]) | here - border << 24
            costs[(left - border) * n + go] = find(row[left], merged) | left - border << 24

    def merge_short(self, part: str, skips: int) -> tuple[list[str], int]:
        """The same as ``merge_long``, in time that grows with the square of the length.

        ``skips`` has a bit for each merge tried.  Also returns how many were tried.
        """
        cost, never = self.costs.get, math.inf
        pieces, tried = list(part), 0
        costs = list(map(cost, map(add, part, part[1:]), repeat(never)))
        while costs and (least := min(costs)) < never:
            i = costs.index(least)
            skip = skips >> tried & 1
            tried += 1
            if skip:
                costs[i] = never
                continue
            pieces[i] = merged = pieces[i] + pieces[i + 1]
            del pieces[i + 1], costs[i]
            if i:
                costs[i - 1] = cost(pieces[i - 1] + merged, never)
            if i < len(costs):
                costs[i] = cost(merged + pieces[i + 1], never)
        return pieces, tried

    def merge_long(self, part: str, skips: bytes) -> list[str]:
        """Merge the characters of ``part``, best score first and then from the left.

        ``skips`` has a byte for each merge tried: at most three a character, as
        every merge makes at most two new pairs.
        """
        pieces: list[str | None] = list(part)
        after = list(range(1, len(pieces) + 1))
        before = list(range(-1, len(pieces) - 1))
        agenda: list[tuple[float, int, str]] = []
        skip = iter(skips)

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(pieces):
                merged = pieces[left] + pieces[after[left]]
                if merged in self.costs:
                    heapq.heappush(agenda, (self.costs[merged], left, merged))

        for i in range(len(pieces) - 1):
            propose(i)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if (pieces[left] is None or right >= len(pieces)
                    or len(pieces[left]) + len(pieces[right]) != len(merged)
                    or pieces[left] + pieces[right] != merged):
                continue  # one of the two was merged otherwise in the meantime
            if next(skip):
                continue
            pieces[left], pieces[right] = merged, None
            after[left] = after[right]
            if after[left] < len(pieces):
                before[after[left]] = left
            propose(before[left])
            propose(left)
        return [piece for piece in pieces if piece is not None]

    def decode(self, ids: array | list[int]) -> str:
        """The text that ``encode`` turned into ``ids``."""
        return b"".join(map(self.content.__getitem__, ids)).decode()[1:]


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """Piece and score by id; blanks stand as blanks, so that no other character means one."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i).replace("▁", " "), model.get_score(i))
            for i in range(model.get_piece_size())]


@lru_cache(maxsize=1)
def shared_codec(pieces: tuple[tuple[str, float], ...], dropout: float, seed: int) -> PieceCodec:
    """One codec for all tasks of a worker process, so that it is built once."""
    return PieceCodec(pieces, dropout, seed)


def numbered_copies(rows: DataFrame) -> DataFrame:
    """(doc_id, text) rows with ``copy``: 0, or from 1 up where equal rows repeat.

    Only hashes are grouped to find repeated rows, and only those rows are
    moved.  Each is moved once per task, however often it repeats.
    """
    hashed = rows.withColumn("h", F.xxhash64("doc_id", "text"))
    repeated = saved(hashed.groupBy("h").count().where("count > 1").select("h"), "repeated")
    if repeated.isEmpty():
        return rows.withColumn("copy", F.lit(0))
    repeated = checked_broadcast(repeated, MOST_HASHES)
    copies = hashed.join(repeated, "h", "left_semi").groupBy("doc_id", "text").count().select(
        "doc_id", "text", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    return hashed.join(repeated, "h", "left_anti").select(
        "doc_id", "text", F.lit(0).alias("copy")).unionByName(copies.repartition("doc_id", "copy"))


def encode_rows(codec: PieceCodec, rows: pa.RecordBatch) -> pa.RecordBatch:
    """(doc_id, n_pieces, pieces, restored) of (doc_id, text, copy) rows."""
    doc_ids, texts, copies = (rows.column(c).to_pylist() for c in ("doc_id", "text", "copy"))
    ids, ends = codec.encode_all(texts, [f"{doc_id}/{crc32(text.encode())}/{copy}"
                                         for doc_id, text, copy in zip(doc_ids, texts, copies)])
    offsets = np.append(0, ends).astype(np.int32)
    restored = [codec.decode(ids[begin:end].tolist()) == text
                for text, (begin, end) in zip(texts, pairwise(offsets.tolist()))]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(np.diff(offsets)),
         pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(restored, pa.bool_())],
        ["doc_id", "n_pieces", "pieces", "restored"])


def encode_documents(docs: DataFrame, model_path: str, dropout: float = DROPOUT,
                     seed: int = SEED, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(doc_id, n_pieces, pieces, restored) of every document, one row out per row in.

    ``restored`` says whether decoding the pieces gave the text back.  Null
    and empty texts have no pieces.  Other columns are ignored.  The model is read
    where this function is called and sent along with the tasks (half a megabyte).

    Skips depend on the id, the text and, for repeated rows, the number of the
    copy, and not on how the rows are split into partitions.
    """
    pieces = tuple(read_pieces(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(pieces, dropout, seed)
        for batch in batches:
            read = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy()) // CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), len(read)]
            for begin, end in pairwise(cuts):
                yield encode_rows(codec, batch.slice(begin, end - begin))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       text_or_empty(text_column).alias("text"))
    return numbered_copies(rows).mapInArrow(
        encode, "doc_id long, n_pieces int, pieces array<int>, restored boolean")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode the ``documents`` table with the model in the folder TOKENIZER_DIR."""
    return encode_documents(read_corpus_table(spark, root, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
