"""Exact deduplication that shuffles only candidate duplicates.

Each input partition sends short fingerprints of its texts, sorted and Golomb-coded, to the reducers that own their
ranges. Each owner responds with a bitmap of the fingerprints it saw more than once (Sanders, Schlag and Müller, 2013).
A second scan flags the candidate duplicates, and only those are shuffled and compared byte for byte.

Joining the responses back to the scan would shuffle it, so each partition reads its responses from shared storage.
A text skips comparison only if they list its fingerprint as unique. If a partition's contents change between
scans, more texts are compared but the result is the same.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm import golomb
from dealwake.llm.texts import blocks, text_bytes
from dealwake.session import get_shuffle_partitions
from dealwake.sources.files import Folder, to_arrow_uri
from dealwake.workspace import materialize, scratch_path

# Approximate upper bound on the number of fingerprints per owner, regardless of corpus size.
_FINGERPRINTS_PER_PARTITION = 2_000_000

logger = logging.getLogger(__name__)


def group_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group keeps its highest
    id, with null ids ranked lowest. Repeated rows are counted separately, and are all marked as kept if their id
    is kept. Other columns are ignored. ``false_positive_rate`` is the approximate fraction of unique texts that
    are compared unnecessarily.
    """
    flagged = documents.select(
        "doc_id",
        flag_duplicate_candidates(documents, false_positive_rate).alias("screened"),
    )
    flagged = materialize(flagged.select("doc_id", "screened.*"))
    unique = flagged.where("suspect IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "digest"
    )

    # To avoid skew, groups are partially aggregated before the shuffle, then replicated per salt for the join.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(documents.sparkSession))
    )
    candidates = flagged.where("suspect IS NOT NULL").withColumn("salt", salt)
    groups = candidates.groupBy("suspect").agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.collect_set("salt").alias("salt"),
    )
    verified = candidates.join(
        groups.withColumn("salt", F.explode("salt")), ["suspect", "salt"]
    )
    return unique.union(verified.select(unique.columns)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Deduplicate by text, returning all columns of the row that :func:`group_exact_duplicates` marks as kept.

    If several rows have the same text and id, exactly one is kept.
    """
    candidate_text = flag_duplicate_candidates(documents, false_positive_rate)[
        "suspect"
    ]
    # False positives depend on the partitioning, so materialize the flags to keep both branches consistent.
    flagged = materialize(
        documents.select(
            F.struct("*").alias("row"), "doc_id", candidate_text.alias("suspect")
        )
    )
    groups = flagged.where("suspect IS NOT NULL").groupBy("suspect")
    deduplicated = groups.agg(
        F.max_by("row", F.struct("doc_id", "row.text")).alias("row")
    )
    return (
        flagged.where("suspect IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def flag_duplicate_candidates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> Column:
    """Run the fingerprint exchange and return a struct column with the fields ``digest`` and ``suspect``.

    ``suspect`` holds the normalized text bytes for a candidate duplicate and is null otherwise.
    """
    spark = documents.sparkSession
    num_documents = documents.count()
    num_owners = max(
        spark.sparkContext.defaultParallelism,
        num_documents // _FINGERPRINTS_PER_PARTITION + 1,
    )
    response_dir = Folder(spark, scratch_path(spark, "fingerprints")).qualified()
    exchange = _FingerprintExchange(
        num_owners,
        int(num_documents / false_positive_rate) // num_owners + 1,
        to_arrow_uri(response_dir),
    )
    schema = "sender int, owner int, count int, code binary"
    requests = documents.select(text_bytes()).mapInArrow(exchange.send, schema)
    responses = requests.groupBy("owner").applyInArrow(
        lambda messages: exchange.answer(messages), f"{schema}, repeated binary"
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(response_dir)

    def flag_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unique_fingerprints = pa.array(exchange.receive())
        for texts in batches:
            digests, candidates = [], []
            for block in blocks(texts, 16 << 20):
                normalized = [text.lower() for text in block]
                unique_mask = pc.is_in(
                    exchange.fingerprints(normalized), unique_fingerprints
                ).to_pylist()
                digests += [hashlib.sha256(text).digest() for text in normalized]
                candidates += [
                    None if is_unique else text
                    for text, is_unique in zip(normalized, unique_mask, strict=True)
                ]
            columns = [
                pa.array(digests, pa.binary()),
                pa.array(candidates, pa.binary()),
            ]
            yield pa.StructArray.from_arrays(columns, ["digest", "suspect"])

    return F.arrow_udf(
        flag_candidates, "digest binary, suspect binary"
    ).asNondeterministic()(text_bytes())


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitioned fingerprint exchange for detecting duplicates across partitions.

    Owner ``i`` handles fingerprints in ``[i * span, (i + 1) * span)``. Responses are stored under ``mailboxes``.
    """

    owners: int
    span: int
    mailboxes: str

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
        )
        return (hashes % np.uint64(self.owners * self.span)).astype(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's fingerprints as one message per owner, sending each fingerprint at most twice."""
        chunks = [
            self.fingerprints([text.lower() for text in block])
            for batch in batches
            for block in blocks(batch[0])
        ]
        if not chunks:
            return
        distinct, frequencies = np.unique(np.concatenate(chunks), return_counts=True)
        owners, values = divmod(
            np.repeat(distinct, np.minimum(frequencies, 2)), self.span
        )
        owner_ids, starts, counts = np.unique(
            owners, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "sender": np.full(
                    len(owner_ids), TaskContext.get().partitionId(), np.int32
                ),
                "owner": owner_ids.astype(np.int32),
                "count": counts.astype(np.int32),
                "code": [
                    golomb.encode(owner_values, self.span)
                    for owner_values in np.split(values, starts[1:])
                ],
            }
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Append a bitmap to each message, marking the fingerprints that the owner received more than once."""
        decoded = self._decode(messages)
        _, inverse, counts = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        is_duplicate = (counts > 1)[inverse]
        offsets = np.cumsum([0, *map(len, decoded)])
        bitmaps = [
            np.packbits(is_duplicate[start:end]).tobytes()
            for start, end in pairwise(offsets)
        ]
        return messages.append_column("repeated", pa.array(bitmaps, pa.binary()))

    def receive(self) -> np.ndarray:
        """Return the fingerprints sent by the current partition that are globally unique."""
        unique = [np.zeros(0, np.int64)]
        if responses := self._read_mailbox(TaskContext.get().partitionId()):
            owners = responses["owner"].to_pylist()
            bitmaps = responses["repeated"].to_pylist()
            for owner, values, bitmap in zip(
                owners, self._decode(responses), bitmaps, strict=True
            ):
                is_duplicate = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), count=len(values)
                )
                unique.append(owner * self.span + values[is_duplicate == 0])
        return np.concatenate(unique)

    def _decode(self, messages: pa.Table) -> list[np.ndarray]:
        codes = messages["code"].to_pylist()
        counts = messages["count"].to_pylist()
        return [
            golomb.decode(code, count, self.span)
            for code, count in zip(codes, counts, strict=True)
        ]

    def _read_mailbox(self, partition_id: int) -> pa.Table | None:
        try:
            filesystem, root = fs.FileSystem.from_uri(self.mailboxes)
        except (pa.ArrowException, OSError) as error:
            logger.warning(
                "Arrow cannot open %s, so every text is compared in full: %s",
                self.mailboxes,
                error,
            )
            return None
        path = f"{root}/sender={partition_id}"
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return None
        return pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        )
