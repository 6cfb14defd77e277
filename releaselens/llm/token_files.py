"""Token ids of a corpus as flat binary files, with 64-bit document offsets.

Layout of a token folder, for each range partition of the document ids:

- `NAME.tokens`: the ids of all its documents one after another, unsigned, little-endian, 16 bits wide if
  the vocabulary fits, else 32
- `NAME.ends`: for each document the position after its last id, 64 bits, counted from the file's start
- `NAME.ids`: the document ids, 64 bits

and one `manifest` table with a row per partition: its files, sizes and `base`, the number of ids in all
partitions before it.  Bases are prefix sums over the partitions, so documents are numbered through
without a pass over the tokens.  Readers map the files into memory.

Documents are stored in ascending id order.  Rows with the same id stand together, ordered by a hash of
their text.  A null text is stored as an empty one and a null id as the smallest 64-bit integer, read
back as null.  An attempt that fails leaves files that no manifest names.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from releaselens.llm.words import blank_separated, ragged_take, store_of, text_blocks

NO_ID = np.iinfo(np.int64).min
KNOWN_WORDS = 600_000  # words whose ids a worker remembers
MANIFEST = "partition int, name string, width int, documents long, tokens long"


class WordEncoder:
    """Encodes whole texts, running the tokenizer once for each distinct word.

    For tokenizers that drop white space and never join what stands on both sides of it.
    """

    _SIMPLE = re.compile(r"([a-z]+)([!#$%&*+,./:;<=>?@|-]*)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            simple = self._SIMPLE.fullmatch(word)
            if simple and simple[2]:  # marks after letters are pieces of their own
                found = self._word(simple[1]) + self._word(simple[2])
            elif simple:
                found = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
            else:
                found = self._encode(word)
            self.known[word] = found
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = blank_separated(texts)
        pieces = [self._word(w) for w in words.distinct.to_pylist()]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(pieces), "<u4")
        used = lengths[words.codes]
        ids = ragged_take(flat, starts[words.codes], used)
        return ids, np.diff(np.concatenate([[0], np.cumsum(used)])[words.bounds])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """The ids with an end id after each document."""
    out = np.full(len(ids) + len(counts), end_id, "<u4")
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text into a new token folder and return its manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        partition = TaskContext.get().partitionId()
        name = f"part-{partition:06d}-{uuid.uuid4().hex}"
        store, path = store_of(folder)
        store.create_dir(path)
        documents = tokens = 0
        with (
            store.open_output_stream(f"{path}/{name}.tokens") as token_file,
            store.open_output_stream(f"{path}/{name}.ends") as end_file,
            store.open_output_stream(f"{path}/{name}.ids") as id_file,
        ):
            for batch in batches:
                for block in text_blocks(batch, "text", 16 << 20):
                    ids, counts = encoder.encode(block.column("text"))
                    token_file.write(_with_end(ids, counts, end_id).astype(f"<u{width}").tobytes())
                    ends = tokens + np.cumsum(counts + 1)
                    end_file.write(ends.astype("<i8").tobytes())
                    id_file.write(block.column("id").fill_null(int(NO_ID)).to_numpy().astype("<i8").tobytes())
                    documents, tokens = documents + block.num_rows, int(ends[-1])
        yield pa.RecordBatch.from_pylist(
            [{"partition": partition, "name": name, "width": width, "documents": documents, "tokens": tokens}],
            schema=pa.schema(
                [("partition", pa.int32()), ("name", pa.string()), ("width", pa.int32())]
                + [("documents", pa.int64()), ("tokens", pa.int64())]
            ),
        )

    spark = docs.sparkSession
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("id", "tie")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
    )
    parts = sorted(p for p in ordered.mapInArrow(write, MANIFEST).collect() if p.documents)  # a row a partition
    bases = accumulate((p.tokens for p in parts), initial=0)
    rows = [(*p, base) for p, base in zip(parts, bases)]
    spark.createDataFrame(rows, f"{MANIFEST}, base long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    store, path = store_of(f"{folder}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str, with_tokens: bool = True) -> DataFrame:
    """Every document of a token folder.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (checksum of its ids as
    little-endian 32-bit integers) and, if asked for, tokens.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = _mapped(folder, part["name"] + ".tokens", f"<u{part['width']}")
            ends = _mapped(folder, part["name"] + ".ends", "<i8")
            ids = _mapped(folder, part["name"] + ".ids", "<i8")
            for first in range(0, len(ids), 2000):
                last = min(first + 2000, len(ids))
                bounds = np.concatenate([ends[first - 1 : first] if first else [0], ends[first:last]]).astype(np.int64)
                block = tokens[bounds[0] : bounds[-1]].astype("<u4")
                inner = bounds - bounds[0]
                sums = [zlib.crc32(block[a:b]) for a, b in zip(inner[:-1], inner[1:])]
                doc_ids = np.array(ids[first:last])
                columns = [
                    pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(part["base"] + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.array(sums, pa.int64()),
                ]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(inner.astype(np.int32), block.astype(np.int32)))
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "tokens"][: len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, schema)
