"""Matrix factorisation by alternating least squares (Zhou et al., 2008; Hu, Koren and Volinsky, 2008).

The loss matches Spark's built-in ALS. That estimator is not used because it only supports 32-bit ids, cannot
warm-start from existing vectors, and puts all ratings of a popular item in one block. Here each vector's normal
equations are a short array of sums, which every task pre-aggregates for its own rows before the shuffle.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from tastemap.functions.arrays import find_key_runs, to_list_array, to_matrix
from tastemap.operators.blocks import Batches, Blocks, choose_sum_partitions
from tastemap.operators.joins import ROW_BYTES, lookup_join
from tastemap.operators.ratings import binarize_totals
from tastemap.runtime.limits import fits_broadcast
from tastemap.runtime.scratch import (
    Counted,
    count_frame,
    materialize,
    materialize_table,
)
from tastemap.sources.models import DEFAULT_RANK, FactorModel

_ID_COLUMNS = ("user_id", "item_id")
_INIT_NOISE = 0.1

# Number of sums numpy computes in roughly the time Spark takes to process one row.
_SUMS_PER_ROW = 10

# Each running task holds several copies of all item sums, so limit them to a fraction of the broadcast threshold.
_BYTES_PER_SUM = 8 * 16


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The loss per rating is ``(rating - dot(x, y))^2 + regularization * (|x|^2 + |y|^2)``.

    Setting ``confidence`` enables implicit feedback: each rated pair counts once as a rating of 1, its squared error
    is weighted by the confidence, and every unrated pair adds ``dot(x, y)^2``.
    """

    rank: int = DEFAULT_RANK
    iterations: int = 15
    regularization: float = 0.1
    confidence: float | None = None
    seed: int = 0

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("Rank, iterations and regularization must be positive.")

    @classmethod
    def for_updating(cls, model: FactorModel) -> "AlsSettings":
        """Return settings for updating ``model`` with new ratings, reusing its rank and any saved regularization."""
        if model.settings.get("confidence") is not None:
            raise ValueError(
                "A model of implicit feedback does not predict ratings; train it anew instead."
            )
        return cls(
            model.rank,
            regularization=model.settings.get("regularization", cls.regularization),
        )

    @property
    def n_sums(self) -> int:
        """Length of one vector's packed normal equations: Gramian upper triangle, right-hand side and rating count."""
        return self.rank * (self.rank + 1) // 2 + self.rank + 1


IMPLICIT_SETTINGS = AlsSettings(confidence=10.0)


def _solve_normal_equations(
    sums: np.ndarray, settings: AlsSettings, background: np.ndarray | None
) -> np.ndarray:
    """Solve for one vector per row of ``sums``. ``background`` is the Gramian of all fixed factors, rated or not."""
    rank = settings.rank
    upper = np.triu_indices(rank)
    products = sums[:, : -rank - 1]
    rhs = sums[:, -rank - 1 : -1]
    if settings.confidence is not None:
        products = (settings.confidence - 1) * products + background[: len(upper[0])]
        rhs = settings.confidence * rhs
    systems = np.empty((len(sums), rank, rank))
    systems[:, upper[0], upper[1]] = systems[:, upper[1], upper[0]] = products
    systems[:, range(rank), range(rank)] += settings.regularization * sums[:, -1:]
    return np.linalg.solve(systems, rhs[:, :, None])[:, :, 0]


def _sums_column(rank: int) -> Column:
    pairs = itertools.combinations_with_replacement(range(rank), 2)
    products = [f"sum(n_ratings * features[{i}] * features[{j}])" for i, j in pairs]
    rhs = [f"sum(rating_sum * features[{i}])" for i in range(rank)]
    return expr(f"array({', '.join(products + rhs)}, double(sum(n_ratings))) AS sums")


def build_normal_equations(
    tallies: DataFrame, key: str, fixed_factors: Counted, rank: int
) -> DataFrame:
    """Aggregate normal equation ``sums`` per ``key``, over ratings whose other id has a vector in ``fixed_factors``.

    Results for separate sets of ratings can be merged by element-wise addition.
    """
    join_key = "item_id" if key == "user_id" else "user_id"
    joined = lookup_join(
        tallies,
        fixed_factors.select(join_key, "features"),
        [join_key],
        row_bytes=ROW_BYTES + 16 * rank,
    )
    return joined.groupBy(key).agg(_sums_column(rank))


def solve_vectors(
    equations: DataFrame,
    key: str,
    settings: AlsSettings,
    background: np.ndarray | None = None,
) -> DataFrame:
    """Solve each row of :func:`build_normal_equations`, returning ``key``, ``n_ratings`` and ``features``."""

    def solve(batches: Batches) -> Batches:
        for batch in batches:
            sums = to_matrix(batch["sums"], settings.n_sums)
            yield _vector_batch(
                key,
                batch[key],
                sums[:, -1],
                _solve_normal_equations(sums, settings, background),
            )

    return equations.select(key, "sums").mapInArrow(solve, _vector_schema(key))


def _vector_schema(key: str) -> str:
    return f"{key} bigint, n_ratings bigint, features array<double>"


def _vector_batch(
    key: str, ids: pa.Array | np.ndarray, counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            key: ids,
            "n_ratings": counts.astype(np.int64),
            "features": to_list_array(vectors),
        }
    )


def start_vector(settings: AlsSettings) -> Column:
    """Build an initial item vector: 1 to capture the mean rating, then deterministic noise from the id and seed."""
    noise = [
        f"{_INIT_NOISE} * (xxhash64(item_id, {settings.seed}, {i}) / {2.0**63})"
        for i in range(1, settings.rank)
    ]
    return expr(f"array({', '.join(['1D', *noise])})")


def train(tallies: Counted, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit an ALS model. Users are solved last, so each user vector is optimal for the final item vectors.

    The user and item factors both include an ``n_ratings`` column.
    """
    model = train_jointly(tallies, [settings])
    return FactorModel(model.users, model.items, settings.rank, asdict(settings))


def train_jointly(tallies: Counted, param_grid: Sequence[AlsSettings]) -> FactorModel:
    """Fit several models in shared passes over the data and concatenate their vectors."""
    if (
        len(
            {
                (settings.iterations, settings.confidence is None)
                for settings in param_grid
            }
        )
        != 1
    ):
        raise ValueError(
            "Models trained together need the same number of iterations and kind of feedback."
        )
    initial_features = concat(*map(start_vector, param_grid))
    items = materialize(
        tallies.frame.select("item_id")
        .distinct()
        .withColumn("features", initial_features)
    )
    return _run_als(tallies, items, param_grid, refit_users=True)


def retrain(
    tallies: Counted, saved_items: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Warm-start from saved item vectors, using only those items' ratings. Each iteration solves users, then items."""
    items = materialize(
        saved_items.join(tallies.frame.select("item_id").distinct(), "item_id")
    )
    matched_ratings = Counted(
        lookup_join(tallies.frame, items.select("item_id"), ["item_id"], "semi"),
        tallies.rows,
    )
    model = _run_als(matched_ratings, items, [settings], refit_users=False)
    return FactorModel(model.users, model.items, settings.rank, asdict(settings))


def fold_in(tallies: DataFrame, model: FactorModel) -> DataFrame:
    """Compute vectors for users in ``tallies`` that are missing from ``model``, holding its item vectors fixed."""
    equations = build_normal_equations(
        tallies, "user_id", count_frame(model.items), model.rank
    )
    new_user_equations = equations.join(model.users, "user_id", "anti")
    return solve_vectors(new_user_equations, "user_id", AlsSettings.for_updating(model))


def _run_als(
    tallies: Counted,
    items: Counted,
    param_grid: Sequence[AlsSettings],
    refit_users: bool,
) -> FactorModel:
    rank = sum(settings.rank for settings in param_grid)
    if param_grid[0].confidence is not None:
        tallies = binarize_totals(tallies)
    if not items.rows:
        return FactorModel(
            *(
                items.spark.createDataFrame([], _vector_schema(key))
                for key in _ID_COLUMNS
            ),
            rank,
        )

    @cache
    def get_user_blocks() -> Blocks:
        cost = (
            tallies.rows
            * sum(settings.n_sums for settings in param_grid)
            / _SUMS_PER_ROW
        )
        return Blocks(
            tallies.frame,
            _ID_COLUMNS,
            choose_sum_partitions(tallies.spark, tallies.rows, cost),
        )

    @cache
    def materialize_ratings() -> DataFrame:
        return materialize_table(tallies.frame).frame

    if _can_broadcast_sums(items, param_grid):
        return FactorModel(
            *_run_als_broadcast(get_user_blocks(), items, param_grid, refit_users), rank
        )
    groups = _group_models_by_memory(items, param_grid)
    factors = None
    for group, span in zip(
        groups, _lengths_to_slices([feature_slices(group)[-1].stop for group in groups])
    ):
        initial_items = items.select(
            "item_id",
            F.slice("features", span.start + 1, span.stop - span.start).alias(
                "features"
            ),
        )
        if _can_broadcast_sums(items, group):
            group_factors = _run_als_broadcast(
                get_user_blocks(), initial_items, group, refit_users
            )
        else:
            group_factors = _alternate_by_joins(
                materialize_ratings(), initial_items, group[0], refit_users
            )
        factors = (
            group_factors
            if factors is None
            else tuple(map(_concat_features, factors, group_factors))
        )
    return FactorModel(*factors, rank)


def _can_broadcast_sums(items: Counted, param_grid: Sequence[AlsSettings]) -> bool:
    return fits_broadcast(
        items.spark,
        items.rows,
        _BYTES_PER_SUM * sum(settings.n_sums for settings in param_grid),
    )


def _group_models_by_memory(
    items: Counted, param_grid: Sequence[AlsSettings]
) -> list[list[AlsSettings]]:
    """Group consecutive models whose combined item sums fit in task memory. An oversized model gets its own group."""
    groups: list[list[AlsSettings]] = []
    for settings in param_grid:
        if groups and _can_broadcast_sums(items, [*groups[-1], settings]):
            groups[-1].append(settings)
        else:
            groups.append([settings])
    return groups


def feature_slices(param_grid: Sequence[AlsSettings]) -> list[slice]:
    """Return each model's slice of the concatenated vectors from :func:`train_jointly`."""
    return _lengths_to_slices([settings.rank for settings in param_grid])


def _lengths_to_slices(lengths: Sequence[int]) -> list[slice]:
    return list(
        itertools.starmap(
            slice, itertools.pairwise(itertools.accumulate(lengths, initial=0))
        )
    )


def _concat_features(first: DataFrame, second: DataFrame) -> DataFrame:
    joined = first.join(second.withColumnRenamed("features", "more"), first.columns[:2])
    return joined.withColumn("features", concat("features", "more")).drop("more")


def _alternate_by_joins(
    tallies: DataFrame, items: Counted, settings: AlsSettings, refit_users: bool
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with one join and one aggregation per half-iteration. Works for any catalogue size."""

    def refit(key: str, fixed_factors: Counted) -> Counted:
        gramian = None
        if settings.confidence is not None:
            unweighted = fixed_factors.frame.selectExpr(
                "features", "1L AS n_ratings", "0D AS rating_sum"
            )
            gramian = np.array(
                unweighted.agg(_sums_column(settings.rank)).first().sums, dtype=float
            )
        equations = build_normal_equations(tallies, key, fixed_factors, settings.rank)
        return materialize(solve_vectors(equations, key, settings, gramian))

    for _ in range(settings.iterations):
        users = refit("user_id", items)
        items = refit("item_id", users)
    return (refit("user_id", items) if refit_users else users).frame, items.frame


def _run_als_broadcast(
    user_blocks: Blocks,
    items: Counted,
    param_grid: Sequence[AlsSettings],
    refit_users: bool,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS by broadcasting a small catalogue, so ratings are shuffled once instead of twice per iteration.

    In each pass a task solves its own users and immediately aggregates them into per-item sums, so user vectors are
    materialized only at the end. Rows per user are bounded by the catalogue size, which the caller has checked.
    """
    spark = items.spark
    sum_slices = _lengths_to_slices([settings.n_sums for settings in param_grid])
    n_sums = sum_slices[-1].stop

    initial_items = items.frame.toArrow().sort_by("item_id")
    item_ids = initial_items["item_id"].to_numpy()
    vectors = to_matrix(initial_items["features"], feature_slices(param_grid)[-1].stop)
    for _ in range(param_grid[0].iterations):
        previous_vectors = vectors
        broadcast_items = spark.sparkContext.broadcast((item_ids, vectors))
        sums = user_blocks.sum(
            _AlsPass(broadcast_items, param_grid).item_sums, (len(item_ids) + 1, n_sums)
        )
        broadcast_items.destroy()
        vectors = np.hstack(
            [
                _solve_normal_equations(sums[:-1, span], settings, sums[-1, span])
                for settings, span in zip(param_grid, sum_slices)
            ]
        )

    broadcast_items = spark.sparkContext.broadcast(
        (item_ids, vectors if refit_users else previous_vectors)
    )
    users = materialize(
        user_blocks.map(
            _AlsPass(broadcast_items, param_grid).user_vectors,
            _vector_schema("user_id"),
        )
    )
    broadcast_items.destroy()
    item_factors = pa.table(_vector_batch("item_id", item_ids, sums[:-1, -1], vectors))
    return (
        users.frame,
        materialize(
            spark.createDataFrame(item_factors, _vector_schema("item_id"))
        ).frame,
    )


def _compute_block_sums(
    block: pa.RecordBatch, group_idx: np.ndarray, fixed_factors: np.ndarray
) -> np.ndarray:
    """Compute :func:`build_normal_equations` in numpy, one row per group. ``fixed_factors`` is (rank, block rows)."""
    counts = block["n_ratings"].to_numpy().astype(float)
    weighted = fixed_factors * counts
    products = (
        weighted[i] * fixed_factors[j]
        for i, j in itertools.combinations_with_replacement(
            range(len(fixed_factors)), 2
        )
    )
    terms = itertools.chain(
        products, fixed_factors * block["rating_sum"].to_numpy(), [counts]
    )
    return np.array([np.bincount(group_idx, term) for term in terms]).T


def _gramian_upper_triangle(vectors: np.ndarray) -> np.ndarray:
    return (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]


@dataclass(frozen=True)
class _AlsPass:
    """One task's ALS pass over blocks of complete user histories. ``shared`` broadcasts the item ids and vectors."""

    shared: Broadcast
    grid: Sequence[AlsSettings]

    def _solved(
        self, blocks: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
        """Yield each block with the item index of each row and the user vectors of each model."""
        item_ids, vectors = self.shared.value
        item_factors = [
            np.ascontiguousarray(vectors[:, span].T)
            for span in feature_slices(self.grid)
        ]
        gramians = [_gramian_upper_triangle(factors.T) for factors in item_factors]
        for block in blocks:
            _, user_idx = find_key_runs(block["user_id"].to_numpy())
            item_idx = np.searchsorted(item_ids, block["item_id"].to_numpy())
            sums = (
                _compute_block_sums(block, user_idx, factors.take(item_idx, axis=1))
                for factors in item_factors
            )
            yield block, item_idx, list(
                map(_solve_normal_equations, sums, self.grid, gramians)
            )

    def user_vectors(self, blocks: Batches) -> Batches:
        for block, _, user_factors in self._solved(blocks):
            starts, _ = find_key_runs(block["user_id"].to_numpy())
            counts = np.add.reduceat(block["n_ratings"].to_numpy(), starts)
            yield _vector_batch(
                "user_id",
                block["user_id"].take(starts),
                counts,
                np.hstack(user_factors),
            )

    def item_sums(self, blocks: Batches) -> np.ndarray:
        """Return one row of normal equation sums per item, plus a final row with the Gramian over all users."""
        n_items = len(self.shared.value[0])
        sums = [np.zeros((n_items + 1, settings.n_sums)) for settings in self.grid]
        for block, item_idx, user_factors in self._solved(blocks):
            _, user_idx = find_key_runs(block["user_id"].to_numpy())
            unique_items, inverse_idx = np.unique(item_idx, return_inverse=True)
            for model_sums, factors in zip(sums, user_factors):
                model_sums[unique_items] += _compute_block_sums(
                    block, inverse_idx, factors.T.take(user_idx, axis=1)
                )
                model_sums[-1, : -factors.shape[1] - 1] += _gramian_upper_triangle(
                    factors
                )
        return np.hstack(sums)
