"""Read and write token ids as Simple-8b encoded binary files, sorted by ascending `doc_id`.

A file consists entirely of little-endian 64-bit words:

    blocks            the documents' concatenated token ids, encoded in blocks of `block_size` ids
    block offsets     the word offset of each block, followed by the end offset of the last one
    document offsets  the same for the documents, measured in tokens
    document ids      non-null ids only; documents with a null id come first
    trailer           block count, document count, null id count, block size, MAGIC

This layout lets any token range be fetched in one read. Rows are range-partitioned by `doc_id` in one shuffle, and
each task streams its partition to a uniquely named file. The folder's `manifest` table lists the committed files
and their offsets in the global token stream, so failed or retried tasks cannot corrupt the output.
"""

from collections.abc import Callable
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import simple8b
from starmart.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_bytes,
)
from starmart.llm.runtime import (
    Batches,
    create_file,
    select_id_and_text,
    map_batches,
    repartition_per_file,
    open_file,
    materialize_to_storage,
)
from starmart.operators.ordering import running_total
from starmart.sources.files import Folder

MAGIC = int.from_bytes(b"S8BTOK01", "little")

_WORD = np.dtype("<i8")
_TRAILER_WORDS = 5
_BATCH_BYTES, _BATCH_IDS = 2**19, 2**18


class TokenFileWriter:
    """Streams documents to a file. Only the offset and document id tables stay in memory."""

    def __init__(self, file: pa.NativeFile, block_size: int):
        self._file, self._block_size = file, block_size
        self._pending = np.zeros(0, np.int64)
        self._block_words, self._lengths, self._doc_ids = (
            [np.zeros(0, np.int64)] for _ in range(3)
        )

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents; any with a null id must come before all others."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(offsets))
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) - len(token_ids) % self._block_size]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the tables and trailer, and return the document and token counts."""
        self._write_blocks(self._pending)
        block_words, lengths, doc_ids = map(
            np.concatenate, (self._block_words, self._lengths, self._doc_ids)
        )
        trailer = [
            len(block_words),
            len(lengths),
            len(lengths) - len(doc_ids),
            self._block_size,
            MAGIC,
        ]
        self._file.write(
            np.concatenate(
                [
                    lengths_to_offsets(block_words),
                    lengths_to_offsets(lengths),
                    doc_ids,
                    trailer,
                ],
                dtype=_WORD,
            )
        )
        return len(lengths), int(lengths.sum())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, offsets = simple8b.encode(token_ids, self._block_size)
        self._file.write(words.astype("<u8", copy=False))
        self._block_words.append(np.diff(offsets))


class TokenFileReader:
    """Random-access reader for a token file. Exposes `doc_ids`, document `offsets`, and any range of token ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start, extra_bytes = divmod(
            file.size() - _TRAILER_WORDS * _WORD.itemsize, _WORD.itemsize
        )
        if (
            trailer_start < 0
            or extra_bytes
            or (trailer := self._words(trailer_start, trailer_start + _TRAILER_WORDS))[
                -1
            ]
            != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, n_null_ids, self._block_size, _ = trailer.tolist()
        tables = self._words(
            trailer_start - (n_blocks + 1) - (n_docs + 1) - (n_docs - n_null_ids),
            trailer_start,
        )
        self._block_offsets, self.offsets, doc_ids = np.split(
            tables, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null_ids, pa.int64()), pa.array(doc_ids)]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self._block_size)
        words = self._words(
            self._block_offsets[first_block],
            self._block_offsets[-(-end // self._block_size)],
        )
        return simple8b.decode(words.view("<u8"))[
            offset_in_block : offset_in_block + end - start
        ]

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((end - start) * _WORD.itemsize, start * _WORD.itemsize),
            _WORD,
        )


def write_token_files(
    docs: DataFrame,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    folder: str,
    block_size: int = 512,
) -> DataFrame:
    """Tokenize each row's `text` (e.g. with a `BatchTokenizer`) into a new `folder` and return its manifest.

    Texts are smaller than their token ids, so they are sorted first and tokenized in the write tasks. Every row is
    written, including duplicates. Rows with a null `doc_id` come first, and ties are broken by a hash of the text.
    Empty input produces no token files.
    """
    target_uri = Folder(docs.sparkSession, folder).uri
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encode)

    def write_partition(batches: Batches) -> Batches:
        batches = rebatch_by_bytes(batches, _BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{uuid4().hex}.s8b"
        with create_file(f"{target_uri}/{file_name}") as file:
            writer = TokenFileWriter(file, block_size)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *broadcast_encoder.value(batch["text"]))
            n_docs, n_tokens = writer.finish()
        yield pa.record_batch(
            {
                "part": first_batch["part"][:1],
                "file": [file_name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    # Include the text hash in the range key so that rows with the same id can be split across partitions.
    sorted_df = select_id_and_text(docs).repartitionByRange(
        "doc_id", F.xxhash64("text")
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn(
        "part", F.spark_partition_id()
    )
    files = materialize_to_storage(
        map_batches(
            sorted_df,
            write_partition,
            "part int, file string, n_docs long, n_tokens long",
        )
    )
    start = F.col("running_total") - F.col("n_tokens")
    manifest = running_total(files, ["part"], "n_tokens").select(
        "file", start.alias("start"), "n_docs", "n_tokens"
    )
    return materialize_to_storage(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, dtype: str = "<u4") -> DataFrame:
    """Read one row per document: `doc_id`, global `start` offset, `n_tokens`, and `ids` as bytes of NumPy `dtype`."""
    source_uri = Folder(spark, folder).uri

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{source_uri}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                for chunk in slice_by_size(np.diff(reader.offsets) + 1, _BATCH_IDS):
                    offsets = reader.offsets[chunk.start : chunk.stop + 1]
                    token_ids = reader.ids(offsets[0], offsets[-1])
                    if not np.array_equal(
                        cast_ids := token_ids.astype(dtype), token_ids
                    ):
                        raise ValueError(
                            f"{entry['file']} holds ids that do not fit {dtype}"
                        )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[chunk],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": binary_column(cast_ids, offsets - offsets[0]),
                        }
                    )

    manifest = repartition_per_file(spark.read.parquet(f"{folder}/manifest"))
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
