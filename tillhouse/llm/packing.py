"""Pack tokenised documents into fixed-length training sequences, splitting only those longer than a sequence.

Each partition is packed independently with bounded-space online best-fit bin packing, so tokens are never
shuffled and task memory does not depend on partition size. The trade-off is a few partially filled
sequences per partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import valid_utf8_text
from tillhouse.llm.kernels.best_fit import pack_partition

_PACKED_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint, bin bigint, offset bigint"
_BIN_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 1024,
    open_bins: int = 8192,
    lookahead_tokens: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `piece`, `start`, `length`, `ids`, `ids_crc32`, `offset` and `sequence_id`.

    Each document is tokenised and terminated with `end_id`, so a null or empty text has one token. A document
    longer than a sequence is split into full-length pieces, except that the first may be shorter. `start` is
    a piece's position in its document, and `offset` is its position in its sequence. Sequences have no gaps.
    `ids_crc32` is a checksum of the ids as little-endian 32-bit integers, for data loaders to verify.

    Every row is packed, including those with a null or duplicate id. Pieces of equal length are placed in
    order of id and text, so packing is deterministic across task retries. Other columns are
    ignored, and empty input gives an empty result.

    Args:
        tokenizer_path: path to a tokenizers JSON file or a `.tiktoken` rank file, readable by every executor.
        open_bins: maximum number of partially filled sequences that each task keeps open.
        lookahead_tokens: approximate number of tokens each task buffers so that it can place long pieces first.
    """
    if min(sequence_length, open_bins) < 1:
        raise ValueError("sequence_length and open_bins must be at least 1")
    pack = partial(
        pack_partition,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        capacity=sequence_length,
        max_open=open_bins,
        lookahead=lookahead_tokens,
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )
    pieces = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack, _PACKED_PIECES_SCHEMA
    )
    sequence_id = F.shiftleft(F.spark_partition_id().cast("bigint"), _BIN_BITS) + F.col(
        "bin"
    )
    return pieces.withColumn("sequence_id", sequence_id).drop("bin")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
