"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

All segmentations of a text are the paths of a lattice whose edges are pieces. A
forward Viterbi pass gives the best score of every position; these scores are exact
estimates for an A-star search that walks back from the end, so the search meets
complete segmentations in order of their scores and never explores a worse one first.

Pieces don't span a word break, so a text's lattice is a chain of small ones. Each
is solved once per worker. The n best segmentations of the text differ from the best
one only in the few words whose second choice costs least, and are put together from
those words' own n best.

Piece ids of a merge-based model follow the order of its merges, which follows
frequency; a piece then scores minus the logarithm of its place. A unigram model's
own scores are used as they are. Characters without a piece are written as bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain, count
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

PIECE_BPE = "$TOKENIZER_DIR/piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
UNIT = re.compile(r" *[^ \n]+| +|\n")
# Units that a worker remembers: how many, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 700_000, 64
# Costs are whole millionths of a nat: sums are exact, so equal paths compare as equal.
UNIT_COST = 1_000_000
CHANGE = pa.struct([("at", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])
ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(CHANGE))]))
OUTPUT = ("ids array<int>, score double, alternatives "
          "array<struct<score: double, changes: array<struct<at: int, replaced: int, ids: array<int>>>>>, exact boolean")


class Solved(dict[str, tuple[bytes, int, float]]):
    """Units with their solutions, found when first asked for; it forgets them all when it is full."""

    def __init__(self, solve: Callable[[str], tuple[bytes, int, float]]) -> None:
        super().__init__()
        self.solve = solve

    def __missing__(self, unit: str) -> tuple[bytes, int, float]:
        if len(self) >= REMEMBERED:
            self.clear()
        solved = self.solve(unit)
        if len(unit) <= LONGEST_REMEMBERED:
            self[unit] = solved
        return solved


class PieceLattice:
    """Segments texts with one SentencePiece model file, which may name environment variables."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.expandvars(model_file))
        size = model.get_piece_size()
        plain = [k for k in range(size)
                 if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k) or model.is_byte(k))]
        merges = all(model.get_score(k) == int(model.get_score(k)) for k in plain)
        self.pieces: dict[str, tuple[int, tuple[int, ...]]] = {}  # piece (spaces as spaces) -> cost and id
        # The same as a tree by character: [what may follow, the edge of the piece that ends here or None].
        self.tree: dict[str, list] = {}
        self.written = [b""] * size
        self.longest = 1
        for k in plain:
            text = model.id_to_piece(k).replace(SPACE, " ")
            if " " in text.lstrip(" ") or ("\n" in text and text != "\n"):
                raise ValueError(f"piece {k} spans a word break")
            edge = self.pieces[text] = (round(UNIT_COST * (log(k + 1) if merges else -model.get_score(k))), (k,))
            self.written[k] = text.encode()
            self.longest = max(self.longest, len(text))
            level = self.tree
            for char in text:
                node = level.setdefault(char, [{}, None])
                level = node[0]
            node[1] = edge
        self.bytes = {}
        for k in range(size):
            if model.is_byte(k):
                value = int(model.id_to_piece(k)[3:5], 16)
                self.bytes[value] = k
                self.written[k] = bytes([value])
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so it can't write every text")
        self.byte_cost = max(cost for cost, _ in self.pieces.values()) + UNIT_COST
        self.known = Solved(self.solve)
        # The words with the closest second choices are few and recur in many texts.
        self.remembered_n_best = lru_cache(100_000)(self.n_best)

    def as_bytes(self, char: str) -> tuple[int, tuple[int, ...]]:
        """The edge of a character that is no piece of its own: its bytes, each a piece."""
        own = tuple([self.bytes[b] for b in char.encode("utf-8", "surrogatepass")])
        return self.byte_cost * len(own), own

    def forward(self, unit: str) -> tuple[list[float], float, list[tuple[int, tuple[int, ...]]]]:
        """Viterbi costs of every position, the second best cost of the end, and the best edge (start, ids) into each.
        """
        size, tree, longest = len(unit), self.tree, self.longest
        best, second = [0] + [inf] * size, [inf] * (size + 1)
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        for start in range(size):
            here, later = best[start], second[start]
            level, end = tree, start
            for char in unit[start:start + longest]:
                if char not in level:
                    break
                level, edge = level[char]
                end += 1
                if edge is None:
                    if end - start > 1:
                        continue
                    edge = self.as_bytes(unit[start])
                cost = here + edge[0]
                if cost < best[end]:
                    second[end] = min(best[end], later + edge[0])
                    best[end] = cost
                    back[end] = (start, edge[1])
                elif cost < second[end]:
                    second[end] = cost
            if end == start:
                cost, own = self.as_bytes(unit[start])
                end += 1
                if here + cost < best[end]:
                    second[end] = min(best[end], later + cost)
                    best[end] = here + cost
                    back[end] = (start, own)
                elif here + cost < second[end]:
                    second[end] = here + cost
        return best, second[-1], back

    def edges_into(self, unit: str, at: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """(start, cost, ids) of every edge of the lattice that ends at a position."""
        for start in range(max(0, at - self.longest), at):
            edge = self.pieces.get(unit[start:at])
            if edge or start == at - 1:
                yield start, *(edge or self.as_bytes(unit[start]))

    def n_best(self, unit: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """Up to ``n`` segmentations (cost, ids), the best first.

        Among equal costs the path that has come furthest goes on, so a text with many
        equal segmentations is no harder than another.
        """
        best, _, _ = self.forward(unit)
        tie = count()
        # (cost of the whole path, place reached, order, cost behind that place, ids behind it as a chain)
        agenda: list[tuple] = [(best[-1], len(unit), next(tie), 0, None)]
        found: list[tuple[int, tuple[int, ...]]] = []
        while agenda and len(found) < n:
            total, at, _, behind, later = heappop(agenda)
            if at:
                for start, cost, own in self.edges_into(unit, at):
                    heappush(agenda, (best[start] + cost + behind, start, next(tie), cost + behind, (own, later)))
                continue
            ids: list[int] = []
            while later:
                own, later = later
                ids += own
            found.append((total, tuple(ids)))
        return found

    def solve(self, unit: str) -> tuple[bytes, int, float]:
        """The best ids of a unit as 32-bit numbers, their cost, and how much more the second choice costs."""
        best, second, back = self.forward(unit)
        at, path = len(unit), []
        while at:
            at, own = back[at]
            path.append(own)
        return array("i", chain.from_iterable(reversed(path))).tobytes(), best[-1], second - best[-1]

    def encode(self, text: str, n: int = 1) -> tuple[np.ndarray, float, list[dict]]:
        """The best ids of a text, their score, and up to ``n`` - 1 alternatives as changes to them.

        Like the library, it puts a space before a text that isn't empty.
        """
        if not text:
            return np.array([], np.int32), 0.0, []
        units = UNIT.findall(" " + text)
        solved = list(map(self.known.__getitem__, units))
        written, costs, more = zip(*solved)
        ids, cost, gaps = np.frombuffer(b"".join(written), np.int32), sum(costs), np.array(more)
        # The units whose second choice costs least; of equal ones the first.
        options = np.flatnonzero(gaps <= np.partition(gaps, min(n, len(gaps)) - 1)[min(n, len(gaps)) - 1])
        options = [k for k in nsmallest(n - 1, options.tolist(), gaps.__getitem__) if gaps[k] < inf]
        texts: list[tuple[int, tuple]] = [(0, ())]
        for k in options:
            chosen, least, _ = solved[k]
            search = self.remembered_n_best if len(units[k]) <= LONGEST_REMEMBERED else self.n_best
            others = [x for x in search(units[k], n) if array("i", x[1]).tobytes() != chosen][:n - 1]
            place = sum(map(len, written[:k])) // 4, len(solved[k][0]) // 4
            texts = nsmallest(n, [*texts, *((more + other - least, (*changes, (*place, own)))
                                            for more, changes in texts for other, own in others)])
        others = [{"score": -(cost + more) / UNIT_COST,
                   "changes": [{"at": at, "replaced": length, "ids": list(own)} for at, length, own in sorted(changes)]}
                  for more, changes in texts[1:]]
        return ids, -cost / UNIT_COST, others

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that was encoded."""
        written = self.written
        return b"".join([written[k] for k in ids]).decode("utf-8", "surrogatepass")[1:]


@cache
def piece_lattice(model_file: str) -> PieceLattice:
    """The worker's lattice for a model file, with the words it remembers from earlier batches."""
    return PieceLattice(model_file)


def changed_ids(ids: list[int], changes: list[dict]) -> list[int]:
    """The ids of an alternative: ``ids`` with its changes applied."""
    out, at = [], 0
    for change in changes:
        out += [*ids[at:change["at"]], *change["ids"]]
        at = change["at"] + change["replaced"]
    return out + list(ids[at:])


def encode_pieces(docs: DataFrame, n: int = 3, model_file: str = PIECE_BPE, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, ids, score, alternatives, exact) of every row: its best segmentation and the next ``n`` - 1.

    The ids are decoded again; ``exact`` says whether they gave the text back. Null and
    empty texts have no ids, score 0 and no alternatives. Rows that repeat are encoded each.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [lattice.encode(text, n) for text in texts]
            exact = [lattice.decode(x[0].tolist()) == text for x, text in zip(found, texts, strict=True)]
            ends = np.cumsum([0, *(len(x[0]) for x in found)]).astype(np.int32)
            ids = np.concatenate([np.array([], np.int32), *(x[0] for x in found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, ids), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], ALTERNATIVES), pa.array(exact, pa.bool_())],
                [id_col, "ids", "score", "alternatives", "exact"])

    return docs.select(id_col, text_col).mapInArrow(
        of_batches, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {OUTPUT}")


def decode_pieces(encoded: DataFrame, model_file: str = PIECE_BPE, id_col: str = "doc_id",
                  ids_col: str = "ids") -> DataFrame:
    """(id, text) of rows with piece ids; null ids give an empty text."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            texts = [lattice.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names)

    names = [id_col, "text"]
    return encoded.select(id_col, ids_col).mapInArrow(
        of_batches, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document: the ids of the best, and how the others differ from it."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"))
    return encoded.withColumn("n_tokens", F.size("ids"))
