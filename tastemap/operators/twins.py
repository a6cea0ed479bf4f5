"""Find users with near-duplicate sets of rated items, using MinHash LSH followed by exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tastemap.operators.joins import lookup_join, salted_join
from tastemap.operators.tiles import tiled_product
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import Counted, materialize

_FINGERPRINT_COLUMNS = ("n_items", "print_1", "print_2")

# Approximate similarity of unrelated rating histories, caused by shared popular items.
_BASELINE_SIMILARITY = 0.15
_MIN_BAND_WIDTH, _MAX_BANDS = 5, 128


def find_similar_users(
    rating_totals: Counted,
    min_jaccard: float = 0.8,
    min_items: int = 20,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return similar user pairs ``user_a < user_b`` with their ``n_shared`` and ``jaccard``.

    Only users with at least ``min_items`` items are considered, and every returned pair meets ``min_jaccard``. The
    false negative rate is ``miss_rate`` at the threshold, lower for more similar pairs, and zero for identical
    histories: users are first deduplicated by history, so a group of duplicate accounts is hashed and verified once.
    """
    user_histories = _group_by_history(rating_totals, min_items)
    histories = user_histories.where("user_id = history").select("history", "n_items")
    user_items = rating_totals.frame.selectExpr("user_id AS history", "item_id")
    history_items = materialize(lookup_join(user_items, histories, ["history"]))

    candidates = materialize(
        _find_candidate_pairs(
            history_items,
            *_choose_lsh_params(user_histories.rows, min_jaccard, miss_rate),
            min_jaccard,
        )
    )
    scored_pairs = _count_shared_items(candidates, history_items).withColumn(
        "jaccard", expr("n_shared / (sizes - n_shared)")
    )
    exact_matches = user_histories.frame.where("user_id != history").selectExpr(
        "history AS history_a",
        "history AS history_b",
        "n_items AS n_shared",
        "1D AS jaccard",
    )
    pairs = (
        scored_pairs.where(col("jaccard") >= min_jaccard)
        .drop("sizes")
        .unionByName(exact_matches.distinct())
    )

    for side in "ab":
        users = user_histories.frame.selectExpr(
            f"history AS history_{side}", f"user_id AS {side}"
        )
        pairs = salted_join(users, materialize(pairs).frame, [f"history_{side}"])
    return pairs.where("history_a != history_b OR a < b").selectExpr(
        "least(a, b) AS user_a", "greatest(a, b) AS user_b", "n_shared", "jaccard"
    )


def _group_by_history(rating_totals: Counted, min_items: int) -> Counted:
    """Return ``user_id``, ``n_items`` and ``history``: the lowest user id with the same 128-bit item fingerprint."""
    fingerprints = rating_totals.frame.groupBy("user_id").agg(
        expr("count(*) AS n_items"),
        expr("bit_xor(xxhash64(1, item_id)) AS print_1"),
        expr("bit_xor(xxhash64(2, item_id)) AS print_2"),
    )
    users = materialize(fingerprints.where(col("n_items") >= min_items))
    history_ids = Counted(
        users.frame.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("user_id").alias("history")
        ),
        users.rows,
    )
    return materialize(
        lookup_join(users.frame, history_ids, _FINGERPRINT_COLUMNS).select(
            "user_id", "n_items", "history"
        )
    )


def _choose_lsh_params(
    n_users: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Band width grows with the user count to keep random collisions per user roughly constant.
    """

    def count_required_bands(band_width: int) -> int:
        collision_prob = min_jaccard**band_width
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )

    band_width = max(
        _MIN_BAND_WIDTH, math.ceil(math.log(max(n_users, 1), 1 / _BASELINE_SIMILARITY))
    )
    while band_width > 1 and count_required_bands(band_width) > _MAX_BANDS:
        band_width -= 1
    return band_width, count_required_bands(band_width)


def _find_candidate_pairs(
    history_items: Counted, band_width: int, n_bands: int, min_jaccard: float
) -> DataFrame:
    """Return pairs of histories that share an LSH bucket and whose size ratio is at least ``min_jaccard``."""
    partitioned = history_items.frame.repartition(
        task_count(history_items.spark, history_items.rows * n_bands), "history"
    )
    minhash_sql = ", ".join(
        f"min(xxhash64(band * {band_width} + {i}, item_id))" for i in range(band_width)
    )
    banded = partitioned.withColumn("band", expr(f"explode(sequence(1, {n_bands}))"))
    buckets = banded.groupBy("history", "n_items", "band").agg(
        expr(f"xxhash64({minhash_sql}) AS bucket")
    )
    collisions = tiled_product(
        materialize(buckets), "bucket", "history", struct("history", "n_items")
    )
    size_ratio = expr(
        "least(left.n_items, right.n_items) / greatest(left.n_items, right.n_items)"
    )
    candidates = collisions.where("left.history < right.history").where(
        size_ratio >= min_jaccard
    )
    return candidates.selectExpr(
        "left.history AS history_a",
        "right.history AS history_b",
        "left.n_items + right.n_items AS sizes",
    ).distinct()


def _count_shared_items(candidates: Counted, history_items: Counted) -> DataFrame:
    items_a, items_b = (
        history_items.select(col("history").alias(f"history_{side}"), "item_id")
        for side in "ab"
    )
    candidate_items = lookup_join(items_a.frame, candidates, ["history_a"])
    shared_items = lookup_join(
        candidate_items, items_b, ["history_b", "item_id"], "semi"
    )
    return shared_items.groupBy("history_a", "history_b", "sizes").agg(
        count("*").alias("n_shared")
    )
