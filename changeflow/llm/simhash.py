"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr
from xxhash import xxh64_intdigest

from changeflow.llm.batches import Strings, apply_text_udf, text_bytes
from changeflow.llm.components import connected_components
from changeflow.llm.trie_join import find_hamming_links
from changeflow.operators.skew import salted_join
from changeflow.runtime import materialize, ensure_parallelism

SEED = 42

# Small enough that a batch's per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_pair_rows: int = 200_000,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest id. Fingerprints are deduplicated before the search, and no task
    searches a trie partition with more than ``max_pair_rows`` rows.

    Null and blank texts have fingerprint 0, which is matched like any other. Texts are never
    truncated. Duplicate rows get the same result. A row with a null id adds no edges; it inherits
    the component of a row with the same fingerprint and a non-null id, or null if there is none.
    """

    def compute_hashes(texts: Strings) -> pa.Array:
        hashes = (
            compute_simhash(text, shingle_words) for text in texts.to_arrow().tolist()
        )
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    hashed = ensure_parallelism(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).select(
        "doc_id",
        apply_text_udf(text_bytes(), "bigint", lambda: compute_hashes).alias(
            "fingerprint"
        ),
    )
    hashed = materialize(hashed, "fingerprints")
    distinct = hashed.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = connected_components(
        find_hamming_links(distinct, max_distance, max_pair_rows)
    )
    components = distinct.join(roots, col("id") == col("node"), "left").select(
        "fingerprint", coalesce("root", "id").alias("component_id")
    )
    joined = salted_join(
        hashed, components, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose id equals their ``component_id`` or is null.

    Rows are also deduplicated on id and text. Texts are compared only for duplicate ids.
    """
    is_kept = bool_or(expr("doc_id IS NULL OR doc_id = component_id")).alias("is_kept")
    id_stats = components.groupBy("doc_id").agg(is_kept, count("*").alias("rows"))
    flagged = materialize(id_stats.where("NOT is_kept OR rows > 1"), "dropped")
    join_cond = docs["doc_id"].eqNullSafe(flagged["doc_id"])
    result = docs.join(flagged, join_cond, "left_anti")
    duplicates = flagged.where("is_kept")
    if not duplicates.isEmpty():
        deduped = docs.join(duplicates, join_cond, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        result = result.union(deduped)
    return result.to(docs.schema)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are hashed with XXH64.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())
