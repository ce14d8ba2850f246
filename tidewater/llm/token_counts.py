"""Token counts of whole texts, by the tokenizer's own library.

Texts are cut where no token can span: before a run of white space (for
SentencePiece, at the space that the library puts before each word anyway). The
parts that a worker hasn't met yet are encoded in batches of about equal bytes, and
only their lengths are kept; a text's count is the sum over its parts. A text of
any length thus costs memory in proportion to one batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

BATCH_BYTES = 1 << 20
# Parts whose lengths a worker remembers: how many before it starts afresh, and the longest in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64
WORD_BPE = "$TOKENIZER_DIR/word_bpe_49k.json"
SPACED_PART = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
SPACE_BETWEEN = re.compile(r"(?<=[^ ]) (?=.)", re.DOTALL)


def byte_batches(parts: Iterable[str], batch_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``parts`` in lists of about ``batch_bytes`` bytes; a longer part is a list of its own."""
    batch: list[str] = []
    size = 0
    for part in parts:
        length = len(part.encode("utf-8", "surrogatepass"))
        if batch and size + length > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += length
    if batch:
        yield batch


class PartLengths:
    """Counts tokens of texts with one tokenizer file (.json or .model)."""

    def __init__(self, tokenizer_file: str) -> None:
        path = os.path.expandvars(tokenizer_file)
        self.known: dict[str, int] = {}
        self.parts, self.lengths = self._pieces(path) if path.endswith(".model") else self._tokens(path)

    @staticmethod
    def _tokens(path: str) -> tuple[Callable, Callable]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return SPACED_PART.findall, lambda batch: map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))

    @staticmethod
    def _pieces(path: str) -> tuple[Callable, Callable]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return SPACE_BETWEEN.split, lambda batch: map(len, model.encode(batch, num_threads=1))

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.parts(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = set().union(*parts) - known.keys()
        for batch in byte_batches(new):
            known.update(zip(batch, self.lengths(batch), strict=True))
        counts = [sum(map(known.__getitem__, own)) for own in parts]
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del known[part]
        return counts


@cache
def part_lengths(tokenizer_file: str) -> PartLengths:
    """The worker's counter for a tokenizer file, with what it remembers from earlier batches."""
    return PartLengths(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str = WORD_BPE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row, without begin, end or other added tokens.

    ``tokenizer_file`` may name environment variables; executors resolve them. Null
    counts as empty: no bytes, no tokens. Rows that repeat are counted each.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = part_lengths(tokenizer_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            counts: list[int] = []
            for group in byte_batches(texts):
                counts += counter.count(group)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    rows = docs.select(id_col, text_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(of_batches, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
