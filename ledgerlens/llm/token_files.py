"""Flat token files: the ids of many texts in a row, a separator after each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.word_tokens import word_encoder


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path there; Spark names some systems in its own way."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "/" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    return fs.FileSystem.from_uri(path)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, separator: int) -> DataFrame:
    """Writes one file of 16-bit ids per task; returns (file, nth, doc_id).

    A repeated task writes the same file again; only a finished file gets its name.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = word_encoder(tokenizer, plain_specials=True), TaskContext.get()
        system, root = storage(folder)
        system.create_dir(root, recursive=True)
        name, nth = f"part-{context.partitionId():05d}.bin", 0
        unfinished = f"{root}/_{name}-{context.taskAttemptId()}"
        with system.open_output_stream(unfinished) as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text.as_py() or ""), dtype="<u4")
                    out.write(np.append(ids, separator).astype("<u2").tobytes())
                places = pa.array(range(nth, nth + batch.num_rows), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([name] * batch.num_rows), places, batch["doc_id"]], ["file", "nth", "doc_id"])
                nth += batch.num_rows
        system.move(unfinished, f"{root}/{name}")

    return documents.select("doc_id", "text").mapInArrow(write, "file string, nth bigint, doc_id bigint")
