"""Write a corpus as binary token shards in training order.

Documents are sorted by id, terminated with an end-of-text token and concatenated into one stream,
which is split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a
slot. Shard ``k`` contains only a fixed range of slots at a fixed stride, so a trainer can read
sequentially and resume from any slot with a single seek. The output bytes depend only on the
documents and settings, not on the cluster or the input partitioning.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.batches import batch_udf, split_batches
from cohortkit.llm.corpus import (
    optimized_write_conf,
    document_key,
    checkpoint_to_storage,
    text_or_empty,
)
from cohortkit.llm.feistel import FeistelPermutation
from cohortkit.llm.ranks import RankEncoder
from cohortkit.operators.joins import small_table_join
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.files import FileSystemClient
from cohortkit.sources.literals import create_literal_df

_TEXT_BATCH_BYTES = 4 << 20
_LAYOUT_FILE = "layout.json"
_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. Tokens are little-endian unsigned integers."""

    sequence_tokens: int
    shard_sequences: int
    key: str
    end_of_text: int
    token_bytes: int
    total_tokens: int

    @property
    def sequences(self) -> int:
        """The number of slots. The stream's last sequence is padded with ``end_of_text``."""
        return -(-self.total_tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last one may be partially filled."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.token_bytes


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, ranks: dict[bytes, int], token_bytes: int
) -> DataFrame:
    """Return each sorted document's ``tokens`` and their ``offset`` within partition ``part``."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    end_of_text_bytes = (max(ranks.values()) + 1).to_bytes(token_bytes, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankEncoder(broadcast_ranks.value, token_bytes)
        offset = 0
        for batch in split_batches(batches, _TEXT_BATCH_BYTES):
            tokens = [
                ids + end_of_text_bytes
                for ids in encoder.encode(batch["text"].to_pylist())
            ]
            counts = np.array(list(map(len, tokens))) // token_bytes
            offsets = offset + np.cumsum(counts) - counts
            offset += counts.sum()
            yield pa.record_batch(
                {
                    "part": batch["part"],
                    "offset": offsets,
                    "count": counts,
                    "tokens": tokens,
                }
            )
        pa.default_memory_pool().release_unused()

    # The input partition id only separates exact duplicates, whose order does not affect the output.
    source_partition = F.spark_partition_id().alias("source")
    return (
        docs.select(
            document_key(docs).alias("key"),
            source_partition,
            text_or_empty().alias("text"),
        )
        .repartitionByRange("key", "source")
        .sortWithinPartitions("key.doc_id", "key.text_hash")
        .select(F.spark_partition_id().alias("part"), F.col("text").cast("binary"))
        .mapInArrow(tokenize, "part int, offset long, count long, tokens binary")
    )


def _split_into_fragments(positioned_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each fragment its ``slot``.

    The ``start`` column holds each document's token offset in the whole stream.
    """
    length = layout.sequence_tokens
    permutation = FeistelPermutation(layout.sequences, layout.key)
    slot_udf = batch_udf(
        lambda sequence_ids: pa.array(permutation(sequence_ids.to_numpy())), "long"
    )
    spanned_sequence_ids = F.expr(
        f"sequence(start div {length}, (start + count - 1) div {length})"
    )
    start_byte = (
        F.expr(f"greatest(sequence_id * {length} - start, 0)") * layout.token_bytes
    )
    end_byte = (
        F.expr(f"least((sequence_id + 1) * {length} - start, count)")
        * layout.token_bytes
    )
    fragment = F.col("tokens").substr(
        (start_byte + 1).cast("int"), (end_byte - start_byte).cast("int")
    )
    return (
        positioned_df.withColumn("sequence_id", F.explode(spanned_sequence_ids))
        # Slice inside the generator so that each fragment row does not carry the whole document.
        .select(
            "sequence_id", "start", F.explode(F.array(fragment)).alias("tokens")
        ).withColumn("slot", slot_udf("sequence_id"))
    )


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, fragments: Iterable[dict]
) -> pa.RecordBatch:
    """Write one shard and return its index rows.

    Data goes to a temporary file that is renamed once complete, so task retries are safe.
    """
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    padding = layout.end_of_text.to_bytes(layout.token_bytes, "little")
    index_rows = []
    with fs.open_output_stream(temp_path) as file:
        for (slot, sequence_id), sequence_fragments in groupby(
            fragments, itemgetter("slot", "sequence_id")
        ):
            tokens = b"".join(fragment["tokens"] for fragment in sequence_fragments)
            n_tokens = len(tokens) // layout.token_bytes
            tokens += padding * (layout.sequence_tokens - n_tokens)
            index_rows.append(
                {
                    "slot": slot,
                    "sequence_id": sequence_id,
                    "shard": shard,
                    "byte_offset": file.tell(),
                    "n_tokens": n_tokens,
                    "sha256": hashlib.sha256(tokens).hexdigest(),
                }
            )
            file.write(tokens)
    fs.move(temp_path, _shard_path(root, shard))
    return pa.RecordBatch.from_pylist(index_rows)


def _write_partition(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for shard, fragments in groupby(rows, itemgetter("shard")):
        yield _write_shard(folder, layout, shard, fragments)


def _write_shard_range(
    fragments_df: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Write a range of shards. Slots are contiguous, so partition bounds need no sampling."""
    spark = fragments_df.sparkSession
    num_partitions = min(len(shards), get_shuffle_partitions(spark))
    partition_id = F.expr(
        f"int((shard - {shards.start}) * {num_partitions} div {len(shards)})"
    )
    index_df = (
        fragments_df.withColumn("shard", F.expr(f"slot div {layout.shard_sequences}"))
        .where(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(
                _write_partition, FileSystemClient(spark).qualified(folder), layout
            ),
            _INDEX_SCHEMA,
        )
    )
    with optimized_write_conf(spark):
        index_df.write.mode("append").parquet(f"{folder}/index")


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks: dict[bytes, int],
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 3,
) -> ShardLayout:
    """Write the shards, an ``index`` table and finally ``layout.json`` to a new or empty folder.

    Each document ends with an end-of-text token, whose id is the highest in ``ranks`` plus one and
    cannot be produced by any input text. A null or empty text yields only that token, and a long
    text spans as many sequences as needed. Duplicate rows are all written, null ids sort first,
    and texts with the same id are ordered by hash. Empty input produces a layout with no shards.

    Shards are written in ``waves`` passes, so executor disks hold only one pass's share of the
    corpus at a time. ``folder`` must be accessible to both Spark and ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark)
    if fs_client.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    end_of_text = max(ranks.values()) + 1
    token_bytes = 2 if end_of_text < 1 << 16 else 4

    stream_df = checkpoint_to_storage(_build_token_stream(docs, ranks, token_bytes))
    tokens_per_partition = dict(
        sorted(stream_df.groupBy("part").sum("count").collect())
    )
    *partition_offsets, total_tokens = accumulate(
        tokens_per_partition.values(), initial=0
    )
    offsets_df = create_literal_df(
        spark, zip(tokens_per_partition, partition_offsets), "part int, shift long"
    )
    positioned_df = small_table_join(stream_df, offsets_df, "part").withColumn(
        "start", F.expr("shift + offset")
    )

    layout = ShardLayout(
        sequence_tokens, shard_sequences, key, end_of_text, token_bytes, total_tokens
    )
    fs_client.make_folder(f"{folder}/index")
    shards_per_wave = max(1, math.ceil(layout.shards / waves))
    for first_shard in range(0, layout.shards, shards_per_wave):
        shards = range(first_shard, min(first_shard + shards_per_wave, layout.shards))
        _write_shard_range(
            _split_into_fragments(positioned_df, layout), folder, layout, shards
        )

    fs, root = FileSystem.from_uri(fs_client.qualified(folder))
    with fs.open_output_stream(f"{root}/{_LAYOUT_FILE}") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each sequence's ``slot``, stream position, file location and checksum."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``. Does not require Spark."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{_LAYOUT_FILE}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, slots_to_skip = divmod(
        min(start_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(slots_to_skip * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, f"<u{layout.token_bytes}")
