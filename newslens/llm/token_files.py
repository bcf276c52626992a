"""Token files for training: flat unsigned integers plus 64-bit document offsets.

A part of the corpus, in the order of document ids, gives three files: ``tokens`` (ids of all
its documents in a row, 16 bits wide if the vocabulary allows it, else 32), ``documents``
(64-bit ids) and ``offsets`` (64-bit positions of the documents in the whole corpus, and the
end).  Parts are written independently; prefix sums over their token counts then give each
part's base.  Readers map the files into memory.

Defined results: null and empty texts consist of the end id; a null document id comes first
and is read back as null; rows with equal ids follow each other, ordered by their texts'
hashes; an empty table gives no documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.shared_files import mapped, task_file, writing
from newslens.llm.subwords import shared_encoder
from newslens.storage import fresh_table_path, materialize

NO_ID = np.iinfo(np.int64).min
TEXTS_AT_ONCE = 2000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the files of ``docs`` (doc_id, text); returns one row per part with its base.

    ``tokenizer`` is the definition, not a path: executors need no copy of the file.
    """
    from tokenizers import Tokenizer

    width = "<u2" if max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size() - 1) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = shared_encoder(tokenizer), task_file(folder, "part")
        n_tokens, ids, sizes = 0, [], []
        with writing(f"{path}.tokens") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    some = batch.slice(start, TEXTS_AT_ONCE)
                    tokens, lengths = encoder.encode([t or "" for t in some.column("text").to_pylist()])
                    out.write(np.insert(tokens, np.cumsum(lengths), end_id).astype(width).tobytes())
                    ids.append(some.column("doc_id").fill_null(NO_ID).to_numpy())
                    sizes.append(lengths + 1)
                    n_tokens += len(tokens) + len(lengths)
        if ids:
            with writing(f"{path}.documents") as out:
                out.write(np.concatenate(ids).astype("<i8").tobytes())
            with writing(f"{path}.sizes") as out:
                out.write(np.concatenate(sizes).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [task_number()], "path": [path], "n_tokens": [n_tokens]})

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["offsets"] = task_file(folder, f"offsets-{row['part']}")
                with mapped(f"{row['path']}.sizes", "<i8") as sizes, writing(row["offsets"]) as out:
                    out.write(np.concatenate([[row["base"]], row["base"] + np.cumsum(sizes)]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema.append(pa.field("offsets", pa.string())))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    parts = materialize(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "token-parts")
    based = parts.withColumn("base", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))
    spread = based.repartition(max(1, parts.count()))
    return materialize(spread.withColumn("width", F.lit(width)).mapInArrow(
        add_offsets, "part long, path string, n_tokens long, base long, width string, offsets string"), "token-offsets")


def task_number() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def read_token_files(parts: DataFrame) -> DataFrame:
    """Position, size and checksum (of 32-bit ids) of every document in the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with (mapped(f"{row['path']}.tokens", row["width"]) as tokens, mapped(f"{row['path']}.documents", "<i8") as ids,
                  mapped(row["offsets"], "<i8") as offsets):
                ends = offsets - offsets[0]
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids), mask=np.asarray(ids == NO_ID)), pa.array(offsets[:-1]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    return fresh_table_path(docs.sparkSession, "token-files")
