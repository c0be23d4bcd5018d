"""Near-duplicate embeddings, found through inverted lists of product codes and confirmed by exact cosines.

Every vector is a member of one list, and its code visits the few lists that may hold a partner. There the members
look up their distances to the codes, and only the vectors that this shortlists travel again, for the exact cosines.

A list's visitors and members are cut into tiles of bounded size, so neither a hot label nor a dense cluster ends up
in one task. The members within half the threshold's angle of a list's centre all link; where they fill a tile, they
form a clique.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)

from adstrata.functions.arrays import to_matrix
from adstrata.llm import classes
from adstrata.llm.batches import (
    TextBatch,
    changes,
    limit_arrow_batch_size,
    list_column,
    counts_to_offsets,
    chunk_by_size,
    struct_column,
)
from adstrata.llm.frames import bounded_sample, uniform_draw, with_struct_fields
from adstrata.llm.quantiser import Quantiser, train_quantiser, normalise_rows
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import write_aside

TRAINING_ROWS = 32_768
TILE_SIDE = 1024

_LIST_KEYS = ("label", "dimension", "list")
_ENTRY_TYPE = "struct<home: bigint, probes: array<bigint>, code: binary, error: float, is_central: boolean>"
_ASSIGNMENT_SCHEMA = "item bigint, list bigint, is_member boolean, in_clique boolean"
# Screening keeps no matrix of pairs, so its tiles hold this many times the members and the visitors.
_SCREENING_SIDES = (4, 64)
# The codes and the queries of one lookup, whose distances should stay in the processor's cache.
_LOOKUP_SHAPE = (2048, 128)
_VALUES_PER_CHUNK = 1 << 21
# Covers the rounding of squared distances that are summed in single precision.
_ROUNDING_TOLERANCE = 1e-4


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9999,
    subspaces: int = 16,
    training_rows: int = TRAINING_ROWS,
    tile_side: int = TILE_SIDE,
    seed: int = 0,
) -> DataFrame:
    """Link rows (vec_id, embedding, label) of one label whose cosine, in double precision, reaches the threshold.

    Adds ``n_links``, ``class_id`` and ``kept``; see `with_classes` for these, for ties and for null ids. A row
    links with nothing if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different lengths are not compared. Equal vectors, and so repeated rows, always link.

    No link is below the threshold. One just at it is found with a chance of about ``recall``, and closer ones more
    surely; only the probing can miss a link, because the codes' errors are stored and allowed for. The quantiser
    is fitted on at most ``training_rows``, which also limit the lists to about a tenth of that; all rows are indexed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies in (0, 1]")
    limit_arrow_batch_size(vectors)
    rows = vectors.where(_is_comparable()).select(
        "vec_id", "label", "embedding", _digest().alias("digest")
    )
    items = write_aside(classes.deduplicate_items(rows, "vec_id"))
    sample = bounded_sample(
        items.select("embedding", uniform_draw(seed, "digest").alias("draw")),
        training_rows,
    )
    if not sample.num_rows:
        tallies = items.selectExpr("item", "0L AS links", "item AS parent")
        return classes.with_duplicate_classes(
            vectors, "vec_id", _digest(), items, tallies
        )

    lists = math.isqrt(items.groupBy("label").count().agg(F.max("count")).first()[0])
    fitted = train_quantiser(
        list(sample["embedding"].to_numpy()), lists, subspaces, threshold, recall, seed
    )
    quantiser = vectors.sparkSession.sparkContext.broadcast(fitted)

    def entries(embeddings: pa.Array) -> pa.Array:
        return _build_index_entries(embeddings, quantiser.value, threshold)

    index = write_aside(
        with_struct_fields(
            items.drop("digest", "first_id"),
            arrow_udf(entries, _ENTRY_TYPE)("embedding"),
        )
    )
    index = index.withColumn("dimension", size("embedding"))
    seats = _assign_to_lists(index, tile_side)
    screened = _group_into_tiles(
        _with_screening_payload(seats),
        *(tile_side * factor for factor in _SCREENING_SIDES),
    ).applyInArrow(
        lambda tile: _screen_tile(tile, quantiser.value, threshold), _ASSIGNMENT_SCHEMA
    )
    reranked = _group_into_tiles(
        _with_vectors(screened, index), tile_side, tile_side
    ).applyInArrow(
        lambda tile: _rerank_tile(tile, quantiser.value, threshold),
        classes.LINK_SUMMARY_SCHEMA,
    )
    tallies = reranked.unionByName(
        classes.summarise_clique_links(
            seats.where("in_clique AND is_member"), *_LIST_KEYS
        )
    )
    return classes.with_duplicate_classes(vectors, "vec_id", _digest(), items, tallies)


def _is_comparable() -> Column:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _digest() -> Column:
    """128 bits for the label and the vector. Hashes pass over nulls, so rows that have any get no digest."""
    return when(
        _is_comparable(),
        array(*(xxhash64(lit(half), "label", "embedding") for half in range(2))),
    )


def _build_index_entries(
    embeddings: pa.Array, quantiser: Quantiser, threshold: float
) -> pa.Array:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    dimensions = pc.list_value_length(embeddings).to_numpy()
    order = dimensions.argsort(kind="stable")
    entries = []
    for same_length in np.split(order, np.flatnonzero(changes(dimensions[order]))[1:]):
        for part in chunk_by_size(
            np.full(len(same_length), len(quantiser.centres)), _VALUES_PER_CHUNK
        ):
            vectors = quantiser.fit_width(
                normalise_rows(
                    to_matrix(embeddings.take(same_length[part])).astype(float)
                )
            )
            homes, probed = quantiser.probes(vectors)
            codes, errors = quantiser.encode(vectors, homes)
            probes = list_column(
                counts_to_offsets(probed.sum(axis=1)), np.nonzero(probed)[1]
            )
            codes = TextBatch(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ).column()
            errors = errors.astype(np.float32)
            central = (vectors * normalise_rows(quantiser.centres[homes])).sum(
                axis=1
            ) > half_angle_cosine
            entries.append(
                struct_column(
                    home=homes,
                    probes=probes,
                    code=codes,
                    error=errors,
                    is_central=central,
                )
            )
    return pa.concat_arrays(entries).take(order.argsort())


def _assign_to_lists(index: DataFrame, side: int) -> DataFrame:
    """Each item as a visitor of each ``list`` in which it can meet another, and once more where it ``is_member``."""
    visits = index.withColumn("list", explode("probes")).drop("probes")
    lists = visits.groupBy(*_LIST_KEYS).agg(
        expr(f"count_if(list = home AND is_central) > {side} AS has_clique"),
        expr("bool_or(list = home) AND count(*) > 1 AS has_pairs"),
    )
    return (
        visits.join(
            prepare_unsized_lookup(lists.where("has_pairs").drop("has_pairs")),
            list(_LIST_KEYS),
        )
        .withColumn("in_clique", expr("list = home AND is_central AND has_clique"))
        .withColumn(
            "is_member",
            expr("explode(if(list = home, array(false, true), array(false)))"),
        )
    )


def _with_screening_payload(seats: DataFrame) -> DataFrame:
    """Seats in which only the members have their vectors, and only the visitors their codes."""
    return seats.selectExpr(
        *_LIST_KEYS,
        *("item", "is_member", "in_clique", "home", "error"),
        *(
            "if(is_member, embedding, NULL) AS embedding",
            "if(is_member, NULL, code) AS code",
        ),
    )


def _with_vectors(shortlisted: DataFrame, index: DataFrame) -> DataFrame:
    """Give the shortlisted seats their vectors, by a join that moves a vector once however many seats it has."""
    wanted = shortlisted.groupBy("item").agg(
        expr("collect_set(struct(list, is_member, in_clique)) AS seats")
    )
    fetched = index.join(prepare_unsized_lookup(wanted), "item")
    return fetched.select(
        "label", "dimension", "item", "copies", "home", "embedding", inline("seats")
    )


def _group_into_tiles(
    seats: DataFrame, member_side: int, visitor_side: int
) -> GroupedData:
    """Cut each list's members and visitors into blocks, and copy each into one tile per block of the others."""
    clique = "greatest(count_if(in_clique AND is_member), count_if(in_clique AND NOT is_member))"
    grids = seats.groupBy(*_LIST_KEYS).agg(
        expr(f"ceil({clique} / {member_side}) AS clique_blocks"),
        expr(
            f"ceil(count_if(is_member AND NOT in_clique) / {member_side}) AS member_blocks"
        ),
        expr(
            f"ceil(count_if(NOT is_member AND NOT in_clique) / {visitor_side}) AS visitor_blocks"
        ),
    )
    dealt = seats.join(prepare_unsized_lookup(grids), list(_LIST_KEYS)).select(
        "*",
        classes.assign_block("if(is_member, member_blocks, visitor_blocks)").alias(
            "own"
        ),
        classes.explode_partner_blocks(
            "if(is_member, visitor_blocks, member_blocks)"
        ).alias("partner"),
    )
    sides = (
        "if(is_member, own, partner) AS member_block",
        "if(is_member, partner, own) AS visitor_block",
    )
    return dealt.selectExpr(*seats.columns, *sides).groupBy(
        *_LIST_KEYS, "member_block", "visitor_block"
    )


def _screen_tile(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    """The seats that may have a link in this tile, by the distances from the members to the visitors' codes."""
    is_member, items, homes = (
        tile[name].to_numpy() for name in ("is_member", "item", "home")
    )
    members = np.flatnonzero(is_member)
    visitors = np.flatnonzero(~is_member)
    shortlisted = np.zeros(tile.num_rows, bool)
    if len(members) and len(visitors):
        queries = quantiser.fit_width(
            normalise_rows(to_matrix(tile["embedding"].take(members)).astype(float))
        )
        codes = TextBatch.of(tile["code"].take(visitors)).data.reshape(
            len(visitors), -1
        )
        # By the triangle inequality, a partner's code is within the radius plus that code's own error.
        reach = (
            np.square(math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy())
            + _ROUNDING_TOLERANCE
        )
        steps = (
            chunk_by_size(np.ones(len(side), int), step)
            for side, step in zip((visitors, members), _LOOKUP_SHAPE)
        )
        for coded, exact in product(*steps):
            rows, columns = visitors[coded], members[exact]
            near = (
                quantiser.distances(queries[exact], codes[coded], homes[rows])
                <= reach[rows, None]
            )
            near &= items[rows, None] != items[columns]
            shortlisted[rows] |= near.any(axis=1)
            shortlisted[columns] |= near.any(axis=0)
    return tile.select(["item", "list", "is_member", "in_clique"]).filter(shortlisted)


def _rerank_tile(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    """Link the shortlisted members and visitors of a list by their exact cosines."""
    is_member, items, homes = (
        tile[name].to_numpy() for name in ("is_member", "item", "home")
    )
    members = np.flatnonzero(is_member)
    visitors = np.flatnonzero(~is_member)
    vectors = normalise_rows(to_matrix(tile["embedding"]).astype(float))
    fitted = quantiser.fit_width(vectors)
    linked = (vectors[members] @ vectors[visitors].T >= threshold) & (
        items[members, None] != items[visitors]
    )

    # Two vectors may each visit the other's list. The link counts where the visitor has the shorter detour.
    visited = np.full(len(visitors), tile["list"][0].as_py())
    outward = quantiser.detours(fitted[visitors], homes[visitors], visited)
    for home in np.unique(homes[visitors[linked.any(axis=0)]]):
        guests = homes[visitors] == home
        back = quantiser.detours(
            fitted[members], homes[members], np.full(len(members), home)
        )[:, None]
        wins_tie = (outward[guests] == back) & (
            items[visitors[guests]] < items[members, None]
        )
        linked[:, guests] &= (outward[guests] < back) | wins_tie
    rows, columns = np.nonzero(linked)
    return classes.summarise_links(tile, members[rows], visitors[columns])
