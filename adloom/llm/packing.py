"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Each document is encoded as its token ids plus one separator, so a null or empty text yields only the
separator. Only documents longer than a sequence are split. Best-fit decreasing then runs on the histogram
of piece lengths, whose size is bounded by the sequence capacity regardless of corpus size. Pieces are
assigned to the planned slots by their rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from adloom.llm.batches import Ragged, make_text_udf
from adloom.llm.corpus import read_table, tokenizer_path, to_valid_utf8
from adloom.llm.segments import TOKEN_ID_DTYPE, ByteTokenizer
from adloom.llm.skew import with_salt
from adloom.schemas import BIGINT, BINARY, build_schema
from adloom.sources.tables import create_local_df
from adloom.storage.objects import Store
from adloom.storage.workspace import Workspace, materialize

SEQUENCE_CAPACITY = 2048
SLOT_SCHEMA = build_schema(
    length=BIGINT,
    first_rank=BIGINT,
    first_sequence=BIGINT,
    first_offset=BIGINT,
    per_sequence=BIGINT,
)

# Each UDF call loads the token ids of one file, so the file size bounds its memory use.
_PIECES_PER_FILE = 1024
_PIECES_PER_TASK = 4 * _PIECES_PER_FILE


@dataclass(frozen=True)
class _SequenceRun:
    """A run of ``count`` sequences with consecutive ids and the same layout so far."""

    first: int
    count: int


def split_documents(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    separator: int = 0,
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every piece after a document's first has exactly ``capacity`` tokens. ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def init_encoder():
        encoder = tokenizer.start()

        def encode(texts: Ragged) -> dict:
            ids = encoder.encode(texts)
            terminated = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], separator), ids.lengths + 1
            )
            piece_counts = -(-terminated.lengths // capacity)
            doc_offsets = np.concatenate([[0], piece_counts.cumsum()])
            pieces_after = (
                np.repeat(doc_offsets[1:], piece_counts)
                - np.arange(doc_offsets[-1])
                - 1
            )
            piece_ends = (
                np.repeat(terminated.offsets[1:], piece_counts)
                - pieces_after * capacity
            )
            pieces = Ragged(
                terminated.values, np.concatenate([[0], piece_ends])
            ).as_binary()
            return {
                "pieces": pa.ListArray.from_arrays(
                    pa.array(doc_offsets, pa.int32()), pieces
                )
            }

        return encode

    pieces_col = make_text_udf(
        init_encoder, build_schema(pieces=ArrayType(BINARY)), 4 << 20
    )(to_valid_utf8())["pieces"]
    tokenized_df = docs.select("doc_id", pieces_col.alias("pieces"))
    head_length = (F.length(col("pieces")[0]) / TOKEN_ID_DTYPE.itemsize).cast(BIGINT)
    pieces = tokenized_df.select("doc_id", head_length.alias("head"), "pieces").select(
        "doc_id", "head", posexplode("pieces").alias("piece", "ids")
    )
    is_head = col("piece") == 0
    start = when(is_head, 0).otherwise(
        col("head") + (col("piece").cast(BIGINT) - 1) * capacity
    )
    length = when(is_head, col("head")).otherwise(capacity)
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, keeping all rows and columns.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Sequence ids are consecutive from 0. Pieces of equal length are ranked by a hash of
    their other columns, so the packing is deterministic for the same rows and session settings.
    """
    input_df = pieces.drop("sequence_id", "offset")
    nested_df = materialize(
        input_df.select(col("length").cast(BIGINT), struct("*").alias("row"))
    )
    salted_df = with_salt(nested_df, "row")
    counts_df = materialize(salted_df.groupBy("length", "_salt").count())
    histogram = dict(counts_df.groupBy("length").sum("count").take(capacity + 1))
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    plan_df = create_local_df(
        pieces.sparkSession, plan_slots(histogram, capacity), SLOT_SCHEMA
    )

    # Rank within each salt bucket to avoid skew: a third of all pieces may have the same length.
    salt_window = Window.partitionBy("length").orderBy("_salt")
    bases_df = counts_df.select(
        "length",
        "_salt",
        (F.sum("count").over(salt_window) - col("count")).alias("base"),
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "_salt").orderBy("row")
    )
    ranked_df = salted_df.join(bases_df, ["length", "_salt"]).select(
        "length", "row", (col("base") + rank_in_salt - 1).alias("rank")
    )

    # Safe to broadcast: each length splits the runs at most a few times, so the capacity bounds the plan size.
    next_first_rank = lead("first_rank").over(
        Window.partitionBy("length").orderBy("first_rank")
    )
    slots_df = plan_df.withColumn("end_rank", next_first_rank).withColumnRenamed(
        "length", "slot_length"
    )
    rank = col("rank")
    in_rank_range = (rank >= col("first_rank")) & coalesce(
        rank < col("end_rank"), lit(True)
    )
    assigned_df = ranked_df.join(
        broadcast(slots_df), (col("length") == col("slot_length")) & in_rank_range
    )
    relative_rank = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("per_sequence")
    )
    offset = col("first_offset") + relative_rank % col("per_sequence") * col("length")
    return assigned_df.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_df: DataFrame, *metadata_cols: str) -> DataFrame:
    """Return each ``sequence_id`` with its pieces' concatenated ``ids`` and their start ``offsets``.

    Any ``metadata_cols`` are returned as struct fields of a ``pieces`` array in the same order.
    """
    parts = sort_array(collect_list(struct("offset", "ids", *metadata_cols)))
    # Repartition first: a task rarely has two pieces of one sequence, so partial aggregation would only add a sort.
    grouped_df = (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = ["sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")]
    if metadata_cols:
        columns.append(
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces")
        )
    return grouped_df.select(*columns)


def build_packed_sequences(
    docs: DataFrame, tokenizer: ByteTokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``ids``, ``doc_ids`` and a ``pieces`` manifest.

    Texts are tokenized once and staged as Parquet in the shared workspace. Packing is planned on metadata
    only, and the token ids are then read back per file. They are thus shuffled only once, by sequence.
    """
    spark = docs.sparkSession
    staging_dir = Workspace(docs.sparkSession).path("pieces")
    pieces = split_documents(docs, tokenizer, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    pieces.write.options(
        maxRecordsPerFile=_PIECES_PER_FILE, compression="zstd"
    ).parquet(staging_dir)
    metadata_cols = [name for name in pieces.columns if name != "ids"]
    metadata_df = spark.read.parquet(staging_dir).select(
        *metadata_cols, "_metadata.file_name", "_metadata.row_index"
    )
    slots_df = pack_pieces(metadata_df, capacity)
    store = Store.at(spark, staging_dir)

    def attach_token_ids(file_slots: pa.Table) -> pa.Table:
        with store.open(file_slots["file_name"][0].as_py()) as file:
            ids = pq.ParquetFile(file).read(["ids"], use_threads=False)["ids"]
        return file_slots.append_column("ids", ids.take(file_slots["row_index"]))

    by_file = slots_df.repartition(
        metadata_df.count() // _PIECES_PER_TASK + 1, "file_name"
    ).groupBy("file_name")
    packed_df = by_file.applyInArrow(
        attach_token_ids, build_schema(slots_df.schema, ids=BINARY)
    )
    sequences_df = assemble_sequences(packed_df, *metadata_cols)
    return sequences_df.select(
        "sequence_id", "ids", col("pieces.doc_id").alias("doc_ids"), "pieces"
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: ByteTokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return each piece's slot assignment, with its token ids replaced by their CRC-32 checksum."""
    pieces = split_documents(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    tokenizer = ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return build_packing_manifest(read_table(spark, data_dir, "documents"), tokenizer)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[dict]:
    """Run best-fit decreasing on a length histogram and return rows matching ``SLOT_SCHEMA``.

    Starting at ``first_rank``, pieces of one length are assigned to consecutive sequences, ``per_sequence``
    at a time. The best-fit sequence for a length remains the best fit until that length no longer fits,
    so a whole run of identical sequences is filled in one step and split only where the pieces run out.
    """
    slots = []
    free_sizes = []
    runs_by_space = {}
    num_sequences = 0

    def add_open_run(free_space: int, run: _SequenceRun) -> None:
        if free_space and run.count:
            if free_space not in runs_by_space:
                insort(free_sizes, free_space)
            runs_by_space.setdefault(free_space, []).append(run)

    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = bisect_left(free_sizes, length)
            if best_fit == len(free_sizes):
                free_space, run = capacity, _SequenceRun(
                    num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += run.count
            else:
                free_space, run = (
                    free_sizes[best_fit],
                    runs_by_space[free_sizes[best_fit]].pop(),
                )
                if not runs_by_space[free_space]:
                    del runs_by_space[free_sizes.pop(best_fit)]
            per_sequence = free_space // length
            slots.append(
                dict(
                    zip(
                        SLOT_SCHEMA.names,
                        (length, rank, run.first, capacity - free_space, per_sequence),
                    )
                )
            )
            num_assigned = min(remaining, per_sequence * run.count)
            num_full, remainder = divmod(num_assigned, per_sequence)
            num_used = num_full + (remainder > 0)
            add_open_run(
                free_space - per_sequence * length, replace(run, count=num_full)
            )
            add_open_run(
                free_space - remainder * length,
                _SequenceRun(run.first + num_full, num_used - num_full),
            )
            add_open_run(
                free_space, _SequenceRun(run.first + num_used, run.count - num_used)
            )
            rank += num_assigned
    return slots
