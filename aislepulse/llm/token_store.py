"""Store a corpus as binary token id files, sorted by `doc_id` in ascending order.

Each task writes one range partition of documents as a `plane_file` with a name unique to the task
attempt. Spark commits a Parquet manifest last, listing only the files from successful attempts, so
executor loss or speculative execution never leaves a partial or duplicate file in the result.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislepulse.folder import HadoopDirectory
from aislepulse.llm.arrays import Ragged, run_start_mask
from aislepulse.llm.frames import prepare_documents
from aislepulse.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from aislepulse.llm.tasks import Batches, Columns, map_partitions, iter_text_slices
from aislepulse.llm.tokenizing import encoder_for, broadcast_tokenizer

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_docs long, n_ids long"
_IDS_PER_READ = 1 << 20


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_size: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the ids to the new directory `path`.

    `plane_bits` is 8 for byte planes or 1 for bit planes. The directory can be on any file system
    accessible to both Spark and Arrow, such as HDFS, S3 or a shared disk.

    Null or empty texts produce only the EOS id; long texts span as many blocks as needed. Rows
    without an id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input produces an empty manifest.
    """
    if plane_bits not in (1, 8) or block_size < 1:
        raise ValueError("a plane has 1 or 8 bits, and a block at least one id")
    directory = HadoopDirectory(docs.sparkSession, path)
    uri = directory.uri
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = iter_text_slices(batches)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = encoder_for(tokenizer.value)
        layout = PlaneLayout(
            block_size, 2 if max(encoder.largest_id, eos_id) < 2**16 else 4, plane_bits
        )
        file_name = (
            f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.planes"
        )
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], slices):
                ids = encoder.encode(batch["text"]).with_last(eos_id)
                writer.append(batch["doc_id"].to_numpy(), ids)
            writer.finish()
        entry = {"file": [file_name], "first_doc_id": first_batch["doc_id"][:1]}
        yield entry | {"n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}

    sorted_docs = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        directory.child(MANIFEST)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored `doc_id` with its `start` offset in the global token stream and `n_tokens`.

    `ids` holds the token ids, including the EOS id, as little-endian unsigned 32-bit integers.
    """
    directory = HadoopDirectory(spark, path)
    uri = directory.uri

    def read_files(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _documents(PlaneReader(stream), entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(directory.child(MANIFEST))
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start = F.sum("n_ids").over(Window.orderBy("first_doc_id")) - col("n_ids")
    entries = manifest.select("file", start.alias("start")).repartition(
        max(1, manifest.count())
    )
    return map_partitions(
        entries, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(reader: PlaneReader, file_offset: int) -> Iterator[Columns]:
    """Yield a file's documents in batches of roughly `_IDS_PER_READ` token ids."""
    batch_starts = np.flatnonzero(run_start_mask(reader.starts[:-1] // _IDS_PER_READ))
    for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
        offsets = reader.starts[start : stop + 1]
        ids = Ragged(
            reader.ids(offsets[0], offsets[-1]).astype("<u4"), offsets - offsets[0]
        )
        yield {
            "doc_id": reader.doc_ids[start:stop],
            "start": file_offset + offsets[:-1],
            "n_tokens": ids.lengths,
            "ids": [row.tobytes() for row in ids.rows()],
        }
