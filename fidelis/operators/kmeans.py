"""k-means from several starts at once.

Each round is one aggregation for all starts: a row finds its nearest centre in every start, and sums and
counts come back per start and centre, so a round moves ``starts * k`` rows however many points there are.
Further centres of a start are drawn with a chance proportional to a point's squared distance from those it
has (k-means++): every point gets an arrival time at that rate from a hash of itself, and the first one to
arrive is taken, which makes a draw an aggregate too. Fits therefore don't depend on how rows are laid out,
but for the rounding of sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Starts are compared once no centre of theirs moves by more than this; only the best is then followed to the end.
ROUGH_SHIFT = 1e-2

Centres = list[list[float]]


@dataclass(frozen=True)
class Fit:
    """Centres in a fixed order and the sum of squared distances of all points to their nearest one."""

    centres: Centres
    cost: float


def _squared(columns: list[str], centre: list[Column]) -> Column:
    gaps = [F.col(c) - x for c, x in zip(columns, centre, strict=True)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def _first_centres(points: DataFrame, columns: list[str], k: int, seeds: tuple[int, ...]) -> dict[int, Centres]:
    starts: dict[int, Centres] = {seed: [] for seed in seeds}
    for _ in range(k):
        taken = []
        for seed, centres in starts.items():
            chance = (F.shiftrightunsigned(F.xxhash64(*points.columns, F.lit(seed), F.lit(len(centres))), 11) + 0.5) / F.lit(2.0**53)
            far = [_squared(columns, [*map(F.lit, c)]) for c in centres]
            rate = F.lit(1.0) if not far else far[0] if len(far) == 1 else F.least(*far)
            arrival = F.when(rate > 0, -F.log(chance) / rate)  # points that are centres never arrive
            taken.append(F.min_by(F.array(*columns), arrival).alias(f"s{seed}"))
        for (_, centres), found in zip(starts.items(), points.agg(*taken).first(), strict=True):
            if found is not None:
                centres.append(list(found))
    return starts


def _round(points: DataFrame, columns: list[str], starts: dict[int, Centres]) -> tuple[dict[int, Centres], dict[int, float], dict[int, float]]:
    """Every start's moved centres, its cost before the move, and the furthest any of its centres moved."""
    k = max(map(len, starts.values()))
    names = [[f"_c{i}_{j}" for j in range(len(columns))] for i in range(k)]
    # The centres come as a table, so that the compiled plan of one round serves all others.
    missing = [None] * len(columns)
    rows = [(seed, *(x for i in range(k) for x in (centres[i] if i < len(centres) else missing))) for seed, centres in starts.items()]
    values = ", ".join("(" + ", ".join("double(null)" if v is None else f"{v!r}D" if isinstance(v, float) else str(v) for v in row) + ")" for row in rows)
    table = points.sparkSession.sql(f"SELECT * FROM VALUES {values} AS starts(_seed, {', '.join(n for own in names for n in own)})")
    far = [_squared(columns, [*map(F.col, own)]) for own in names]
    least = F.least(*far) if k > 1 else far[0]
    nearest = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        nearest = F.when(F.col(f"_d{i}") == F.col("_least"), i).otherwise(nearest)
    joined = points.select(*columns).crossJoin(F.broadcast(table))  # a row per start
    measured = joined.select("_seed", *columns, least.alias("_least"), *(d.alias(f"_d{i}") for i, d in enumerate(far)))
    sums = measured.groupBy("_seed", nearest.alias("_i")).agg(F.sum("_least"), F.count(F.lit(1)), *(F.sum(c) for c in columns))
    moved = {seed: [list(c) for c in centres] for seed, centres in starts.items()}
    cost, shift = dict.fromkeys(starts, 0.0), dict.fromkeys(starts, 0.0)
    for seed, i, total, n, *values in sums.collect():
        moved[seed][i] = [v / n for v in values]
        cost[seed] += total
        shift[seed] = max(shift[seed], max(abs(a - b) for a, b in zip(moved[seed][i], starts[seed][i], strict=True)))
    return moved, cost, shift


def fit(points: DataFrame, columns: list[str], k: int, seeds: tuple[int, ...], max_rounds: int = 500, tolerance: float = 1e-9) -> Fit:
    """The best of the fits that begin with each of ``seeds``, followed until no centre moves by more than ``tolerance``.

    ``points`` have no nulls in ``columns`` and are read once a round, so store them first. With fewer than
    ``k`` distinct points there are as many centres as points. No points, or a best fit that still moves
    after ``max_rounds``, are an error.
    """
    return fit_each(points, columns, (k,), seeds, max_rounds, tolerance)[k]


def fit_each(
    points: DataFrame, columns: list[str], ks: tuple[int, ...], seeds: tuple[int, ...], max_rounds: int = 500, tolerance: float = 1e-9
) -> dict[int, Fit]:
    """:func:`fit` for several numbers of centres, whose starts all share one aggregation a round.

    A seed draws its centres once: its start with ``k`` centres is the first ``k`` of them.
    """
    drawn = _first_centres(points, columns, max(ks), seeds)
    if not any(drawn.values()):
        raise ValueError("k-means needs at least one point")
    names = dict(enumerate((k, seed) for k in ks for seed in seeds))
    starts = {n: drawn[seed][:k] for n, (k, seed) in names.items()}
    done: dict[int, tuple[float, Centres]] = {}
    rounds = 0
    while starts and rounds < max_rounds:
        starts, cost, shift = _round(points, columns, starts)
        done |= {n: (cost[n], starts[n]) for n in starts if shift[n] <= ROUGH_SHIFT}
        starts = {n: centres for n, centres in starts.items() if n not in done}
        rounds += 1
    best = {k: min((n for n in done if names[n][0] == k), key=lambda n: (done[n][0], names[n][1]), default=None) for k in ks}
    if None in best.values():
        raise RuntimeError(f"no k-means fit settled within {max_rounds} rounds")
    starts = {n: done[n][1] for n in best.values()}
    found: dict[int, Fit] = {}
    for _ in range(max_rounds):
        starts, cost, shift = _round(points, columns, starts)
        found |= {names[n][0]: Fit(starts[n], cost[n]) for n in starts if shift[n] <= tolerance}
        starts = {n: centres for n, centres in starts.items() if names[n][0] not in found}
        if not starts:
            return found
    raise RuntimeError(f"the best k-means fit still moves after {max_rounds} rounds")
