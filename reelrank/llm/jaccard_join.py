"""Grouping near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Shingles that no second document has are only counted. Documents with equally many shingles and
   the same shared ones are alike towards all others, so one represents their class.
2. PartEnum signatures put any two similar representatives into a common bucket.
3. Each is compared with one central member of its buckets, which settles most groups. What is left
   to compare are bucket mates in different components that no cheap bound tells apart.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from reelrank.functions.arrays import (
    flatten,
    lengths_to_offsets,
    positions_in_runs,
    to_lists,
)
from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import aggregate
from reelrank.functions.skew import join_skewed
from reelrank.llm import corpus
from reelrank.llm.corpus import BLOCK_BYTES, CHUNK_BYTES, Columns
from reelrank.llm.hashing import (
    is_first_occurrence,
    mix,
    run_sums,
    shard_of,
    sorted_runs,
)
from reelrank.llm.parcels import PACKETS_SCHEMA, ShuffleRouter
from reelrank.llm.partenum import Signatures, max_differences
from reelrank.llm.sieve import repeated_windows
from reelrank.llm.spans import flatten_spans
from reelrank.llm.words import Words, coverage_mask, expand_ranges
from reelrank.operators.components import connected_roots

SETS_SCHEMA = "doc_id LONG, size LONG, private LONG, shared ARRAY<LONG>, parity ARRAY<LONG>, class BINARY"

# A signature's holders are named by the sum of their ids' hashes. Signatures with the same holders
# thus make one bucket; should two sums agree by chance, there are only more candidates.
COUNT_DTYPE = np.dtype([("signature", "<u8"), ("holders", "<i8"), ("bucket", "<u8")])
BLOCK_COUNT_DTYPE = np.dtype([*COUNT_DTYPE.descr, ("block", "<u4")])

# Shared shingles are hashed to the bits of so many machine words, and each flips its bit. Two sets
# differ in at least as many shingles as bits (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
PARITY_WORDS = 16

# What a shared shingle, with its signatures, weighs against a byte of text when tasks are sized.
SHINGLE_WEIGHT = 24


def similarity_components(
    docs: DataFrame, width: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per ``doc_id``: its ``n_shingles``, and the least id that links lead to as ``component_id``.

    Shingles are the distinct runs of ``width`` words between ASCII white space, with A to Z in
    lower case; a shorter text is one shingle. Two documents link if their Jaccard similarity is
    ``percent`` or more. No link is missed, and shingles are compared by 64-bit fingerprints.

    A null or empty text has no shingles and no links; a long one is read whole. Rows that share an
    id count as one, that with the greatest text. Rows without an id give no row. Other columns are
    ignored, and an empty table stays empty. ``block_bytes`` sizes the tasks, not the result.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be from 1 to 100 percent, not {percent}."
        )
    texts = corpus.deduplicate_by_id(corpus.texts_with_ids(docs))
    with corpus.Scratch() as scratch:
        sets = _shingle_sets(texts, width, percent, block_bytes, scratch)
        linkable = sets.filter("class IS NOT NULL")
        classes = scratch.keep(
            aggregate(linkable, ["class"], node="min(doc_id)"), "classes"
        )
        nodes = linkable.drop("class").withColumnRenamed("doc_id", "node")
        nodes = scratch.keep(nodes.join(classes, "node", "semi"), "representatives")
        members = scratch.keep(_bucket_members(nodes, percent, block_bytes), "buckets")
        roots = _find_components(members, nodes, percent, scratch)

        least = scratch.keep(aggregate(roots, ["root"], least="min(node)"), "least-ids")
        named = classes.join(join_skewed(roots, least, ["root"]), "node", "left")
        placed = join_skewed(
            linkable.drop("shared"), scratch.keep(named, "named"), ["class"]
        )
        class_links = f"100 * (size - private) >= {percent} * (size + private)"
        component = f"coalesce(least, IF({class_links}, node, doc_id)) AS component_id"
        alone = sets.filter("class IS NULL").select("doc_id", "size", "doc_id")
        found = placed.selectExpr("doc_id", "size AS n_shingles", component).union(
            alone
        )
        return corpus.write_step(found, "components").rows


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep, with all its columns, the row with the least id of each similarity component.

    Rows without an id or without words all stay; of rows that share an id, that with the greatest
    text stands for all. An empty table stays empty.
    """
    docs = corpus.deduplicate_by_id(docs)
    followers = similarity_components(docs, width, percent).filter(
        "doc_id != component_id"
    )
    # Written by themselves, they have a known size, and the texts stay put while that is small.
    followers = corpus.write_step(followers.select("doc_id"), "followers").rows
    return docs.join(followers, "doc_id", "anti")


def shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, position and fingerprint of each shingle at its first occurrence in its text."""
    words = Words(texts, lower=True)
    firsts, hashes = words.windows(width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    starts = words.firsts[short]
    lengths = words.counts[short]
    whole = mix(
        words.hashes[expand_ranges(starts, lengths)] + mix(positions_in_runs(lengths))
    )
    firsts = np.append(firsts, starts)
    hashes = np.append(hashes, run_sums(whole, lengths))
    rows = words.text_of[firsts]
    new = is_first_occurrence(hashes + mix(np.arange(len(texts)))[rows])
    return rows[new], (firsts - words.firsts[rows])[new], hashes[new]


def _shingle_sets(
    texts: DataFrame,
    width: int,
    percent: int,
    block_bytes: int,
    scratch: corpus.Scratch,
) -> DataFrame:
    """Every text's ``size``. One that could link also has ``shared`` shingles and a class."""

    def describe(block: pa.Table) -> Columns:
        rows, positions, hashes = shingles(block["text"], width)
        bases = lengths_to_offsets(
            np.asarray(pc.binary_length(block["text"]).fill_null(0))
        )
        owners, starts, ends = flatten_spans(block["spans"])
        marked = coverage_mask(bases[owners] + starts, bases[owners] + ends, bases[-1])
        is_shared = marked[bases[rows] + positions]
        sizes = np.bincount(rows, minlength=len(block))
        counts = np.bincount(rows[is_shared], minlength=len(block))
        linkable = (100 * counts >= percent * sizes) & (sizes > 0)
        chosen = np.flatnonzero(is_shared & linkable[rows])
        chosen = chosen[np.argsort(rows[chosen], kind="stable")]
        shared = to_lists(hashes[chosen].view(np.int64), counts * linkable)
        classes = [None] * len(block)
        for row in np.flatnonzero(linkable):
            classes[row] = sha256(
                np.append(np.sort(shared[row].values), sizes[row])
            ).digest()[:16]
        parity = np.zeros((len(block), PARITY_WORDS), np.uint64)
        flipped = rows[chosen], shard_of(hashes[chosen], PARITY_WORDS)
        np.bitwise_xor.at(parity, flipped, np.uint64(1) << (hashes[chosen] & 63))
        return {
            "doc_id": block["doc_id"],
            "size": sizes,
            "private": sizes - counts,
            "shared": shared,
            "parity": to_lists(
                parity[linkable].view(np.int64).ravel(), PARITY_WORDS * linkable
            ),
            "class": classes,
        }

    shards = corpus.shard_count(texts, block_bytes)
    repeated = repeated_windows(
        texts, lambda column: shingles(column, width), shards, block_bytes
    )
    marked = texts.join(scratch.keep(repeated, "shared-shingles"), "doc_id", "left")
    return scratch.keep(
        corpus.map_blocks(marked, describe, SETS_SCHEMA, CHUNK_BYTES), "shingle-sets"
    )


def _bucket_members(nodes: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """Each ``node`` in the buckets of its rarest signatures.

    A partner that it first meets in a bucket differs from it in at least ``distance`` shared
    shingles. Holders are counted per block first, so a common signature is no hot key.
    """
    blocks = corpus.shard_count(nodes, block_bytes, f"{SHINGLE_WEIGHT} * size")
    schema = "bucket LONG, node LONG, size LONG, private LONG, distance LONG"
    outward = ShuffleRouter(BLOCK_COUNT_DTYPE, blocks)
    back = ShuffleRouter(COUNT_DTYPE, blocks)

    def sign(block: pa.Table) -> tuple[Signatures, np.ndarray, np.ndarray]:
        features, counts = flatten(block["shared"])
        signed = Signatures.of(
            features.view(np.uint64), counts, block["size"].to_numpy(), percent
        )
        return signed, *sorted_runs(signed.values)

    def tally(block: pa.Table) -> Columns:
        signed, order, holders = sign(block)
        distinct = signed.values[order[lengths_to_offsets(holders)[:-1]]]
        buckets = run_sums(
            mix(block["node"].to_numpy())[signed.appearances[order] // 2], holders
        )
        home = np.full(len(distinct), block["shard"][0].as_py())
        return outward.pack(
            shard_of(distinct, blocks), distinct, holders, buckets, home
        )

    def add_up(
        signatures: np.ndarray,
        holders: np.ndarray,
        buckets: np.ndarray,
        homes: np.ndarray,
    ) -> Columns:
        order, runs = sorted_runs(signatures)
        holders, buckets = (
            np.repeat(run_sums(c[order], runs), runs) for c in (holders, buckets)
        )
        common = holders > 1
        order = order[common]
        return back.pack(
            homes[order], signatures[order], holders[common], buckets[common]
        )

    def choose(block: pa.Table, totals: pa.Table) -> Columns:
        signed, order, runs = sign(block)
        signatures, *answers = back.unpack(totals)
        answered = np.searchsorted(
            signed.values[order[lengths_to_offsets(runs)[:-1]]], signatures
        )
        places = order[
            expand_ranges(lengths_to_offsets(runs)[answered], runs[answered])
        ]
        holders = np.ones(len(order), np.int64)
        buckets = np.zeros(len(order), np.int64)
        holders[places], buckets[places] = (
            np.repeat(column, runs[answered]) for column in answers
        )
        sizes = block["size"].to_numpy()
        private = block["private"].to_numpy()
        allowances = max_differences(sizes, private, percent)
        rows, entered, distances = signed.rarest(holders, buckets, allowances)
        known = {name: block[name].take(rows) for name in ("node", "size", "private")}
        return known | {"bucket": entered, "distance": distances}

    dealt = nodes.selectExpr(
        "* EXCEPT (parity)", f"{hash_bucket(blocks, 'node')} AS shard"
    )
    totals = outward.receive(
        corpus.map_shards(dealt, blocks, tally, PACKETS_SCHEMA), add_up, PACKETS_SCHEMA
    )
    return corpus.cogroup_shards(dealt, back.relayed(totals), blocks, choose, schema)


def _find_components(
    members: DataFrame, nodes: DataFrame, percent: int, scratch: corpus.Scratch
) -> DataFrame:
    """A ``root`` for every ``node`` that has a link, the same throughout its component."""
    centres = aggregate(members, ["bucket"], centre="min(struct(private / size, node))")
    offered = join_skewed(members, scratch.keep(centres, "centres"), ["bucket"])
    stars = aggregate(offered, ["node"], other="min(centre).node").filter(
        "node != other"
    )
    links = scratch.keep(
        _verify_pairs(scratch.keep(stars, "stars"), nodes, percent), "star-links"
    )
    roots = connected_roots(links)

    placed = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    placed = scratch.keep(placed, "placed-members")
    parties = aggregate(placed, ["bucket", "root"], strength="count(*)")
    divided = aggregate(
        parties, ["bucket"], main="max(struct(strength, root)).root", n="count(*)"
    )
    divided = scratch.keep(divided.filter("n > 1").drop("n"), "divided-buckets")
    if divided.isEmpty():
        return roots

    unsettled = join_skewed(placed, divided, ["bucket"])
    unsettled = unsettled.join(nodes.select("node", "parity"), "node")
    rest = _candidate_pairs(scratch.keep(unsettled, "unsettled-members"), percent)
    return connected_roots(
        links.union(_verify_pairs(scratch.keep(rest, "open-pairs"), nodes, percent))
    )


def _candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each ``other`` outside its bucket's ``main`` component, with the mates it could be like."""
    outsiders = members.filter("root != main").selectExpr(
        "bucket", "struct(*) AS other"
    )
    flipped = " + ".join(
        f"bit_count(parity[{n}] ^ other.parity[{n}])" for n in range(PARITY_WORDS)
    )
    in_size = "abs(size - private - other.size + other.private)"
    apart = f"private + other.private + greatest(distance, other.distance, {in_size}, {flipped})"
    mates = join_skewed(members, outsiders, ["bucket"]).filter(
        "root = main OR root < other.root"
    )
    close = mates.filter(
        f"{100 + percent} * ({apart}) <= {100 - percent} * (size + other.size)"
    )
    return close.selectExpr("node", "other.node AS other").distinct()


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``node`` and ``other`` that are similar. Many may have the same ``other``."""
    others = nodes.selectExpr(
        "node AS other", "size AS other_size", "shared AS other_shared"
    )
    both = join_skewed(pairs, others, ["other"]).join(nodes, "node")
    common = "size(array_intersect(shared, other_shared))"
    similar = both.filter(
        f"{100 + percent}L * {common} >= {percent} * (size + other_size)"
    )
    return similar.select("node", "other")
