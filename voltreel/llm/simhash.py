"""Near-duplicate detection with SimHash (Charikar 2002), by Hamming distance between fingerprints.

Text that is null or has no words gets fingerprint 0 and is matched like any other. Every row is
reported, including duplicates. A group's id is null only if it has no non-null ``doc_id``.
Empty input gives empty output.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from voltreel.llm.batches import make_text_udf
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.hamming_trie import KEY_BITS, MAX_KEYS_PER_TASK, find_spanning_edges
from voltreel.operators.components import edge_components
from voltreel.operators.joins import lookup_join
from voltreel.operators.sizing import partitions_for
from voltreel.storage.scratch import materialize, release_materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLES_PER_STEP = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half the shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace. A shingle is
    ``shingle_words`` consecutive words, or all words of a shorter text, joined by spaces.
    Repeated shingles count once per occurrence.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(KEY_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, KEY_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    task_keys: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before entering the trie, so exact duplicates add no candidate pairs.
    """
    simhash_udf = make_text_udf(
        documents.sparkSession, partial(_compute_simhash_batch, shingle_words), "long"
    )
    fingerprints = materialize(
        select_id_and_text(documents).select(
            "doc_id", simhash_udf("text").alias("item")
        )
    )
    keys = materialize(
        fingerprints.groupBy("item").agg(F.min("doc_id").alias("first_id"))
    )

    raw_edges = find_spanning_edges(
        keys.select("item", col("item").alias("key")), max_distance, task_keys
    )
    edges = materialize(raw_edges.distinct())
    connected_keys = materialize(
        edge_components(edges, partitions_for(edges)).join(keys, "item")
    )
    release_materialized(edges)
    labels = materialize(
        connected_keys.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    key_labels = lookup_join(connected_keys, labels, ["component"]).select(
        "item", "least_id"
    )
    components = keys.join(key_labels, "item", "left").select(
        "item", coalesce("least_id", "first_id").alias("component_id")
    )
    return lookup_join(fingerprints, materialize(components), ["item"]).select(
        "doc_id", col("item").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all columns unchanged.

    Rows sharing an id count as one document, and one of them is kept if that id is the smallest in
    any group. Rows with a null id cannot be distinguished, so all are kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_representative = bool_or(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(is_representative, count("*").alias("copies"))
        .filter("copies > 1 or not leads")
        .drop("copies")
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("content"))
    deduplicated = lookup_join(rows, duplicate_ids.select("doc_id"), ["doc_id"], "anti")
    repeated_representatives = duplicate_ids.filter("leads").select("doc_id")
    if not repeated_representatives.isEmpty():
        duplicate_rows = lookup_join(rows, repeated_representatives, ["doc_id"], "semi")
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select("content.*")


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [compute_simhash(text, shingle_words) for text in encoded_texts], pa.int64()
    )
