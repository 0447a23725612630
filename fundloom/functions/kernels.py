"""NumPy kernels that run inside Spark tasks on Arrow batches of bounded size.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_YEAR = 365
CODE_BITS = 40
LANDMARKS_PER_CENTROID = 4
POWER_ITERATIONS = 2
HOLDINGS_BATCH_SIZE = 256


def normalize_rows(series: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to mean-centred, L2-normalized rows whose dot products are Pearson correlations.

    A constant list yields a row of NaN.
    """
    lists = series.combine_chunks() if isinstance(series, pa.ChunkedArray) else series
    rows = lists.flatten().to_numpy().reshape(len(lists), -1)
    if rows.shape[1] < 2:
        return np.full((len(lists), 1), np.nan)
    centred = rows - rows.mean(axis=1, keepdims=True)
    norms = np.where(np.ptp(rows, axis=1) > 0, np.linalg.norm(centred, axis=1), np.nan)
    return centred / norms[:, None]


def correlation_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise correlations between the ``returns`` of two tables.

    Results are rounded so that floating-point error cannot break ties between identical funds.
    """
    if not (len(left) and len(right)):
        return np.zeros((len(left), len(right)))
    return np.round(
        normalize_rows(left["returns"]) @ normalize_rows(right["returns"]).T, 13
    ).clip(-1, 1)


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``k`` finite scores.

    Ties are broken by lowest column index.
    """
    remaining = scores.copy()
    rows = np.arange(len(scores))
    results = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        results.append((rows, columns, remaining[rows, columns]))
        remaining[rows, columns] = -np.inf
    row_idx, col_idx, top_scores = (np.concatenate(part) for part in zip(*results))
    is_finite = np.isfinite(top_scores)
    return row_idx[is_finite], col_idx[is_finite], top_scores[is_finite]


def top_k_correlated_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return (amfi_code, peer_code, correlation) for each query's top ``k`` candidates, excluding self-matches."""
    candidates = candidates.sort_by("amfi_code")
    scores = np.full((len(queries), 1), -np.inf)
    if len(queries) and len(candidates):
        query_codes, candidate_codes = (
            table["amfi_code"].to_numpy().astype(str) for table in (queries, candidates)
        )
        scores = np.where(
            query_codes[:, None] == candidate_codes,
            -np.inf,
            correlation_matrix(queries, candidates),
        )
    query_idx, candidate_idx, top_scores = top_k_per_row(scores, k)
    codes = {
        "amfi_code": queries["amfi_code"].take(query_idx),
        "peer_code": candidates["amfi_code"].take(candidate_idx),
    }
    return pa.table({**codes, "correlation": top_scores})


def compute_locality_codes(
    vectors: np.ndarray, landmarks: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a locality-sensitive hash per unit vector, so that similar vectors sort close together.

    The high bits index the nearest centroid, with centroids sampled from the landmarks. The low ``CODE_BITS`` bits
    record the vector's side of hyperplanes that split the landmarks at the median. The normals are random linear
    combinations of the centred landmarks, so they favour high-variance directions. Each seed gives different splits.
    """
    rng = np.random.default_rng(seed)
    centroids = _projection_tree_order(
        rng.permutation(landmarks)[::LANDMARKS_PER_CENTROID], rng
    )
    normals = rng.normal(size=(CODE_BITS, len(landmarks))) @ (
        landmarks - landmarks.mean(axis=0)
    )
    hash_bits = vectors @ normals.T > np.median(landmarks @ normals.T, axis=0)
    return (vectors @ centroids.T).argmax(axis=1) << CODE_BITS | hash_bits @ (
        1 << np.arange(CODE_BITS, dtype=np.int64)
    )


def _projection_tree_order(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the points in the leaf order of a projection tree.

    Each node is split at its mean along its first principal component, approximated by power iteration.
    """
    leaves, stack = [], [points]
    while stack:
        node = stack.pop()
        if len(node) <= 2:
            leaves.append(node)
            continue
        centred = node - node.mean(axis=0)
        projection = rng.normal(size=len(node))
        for _ in range(POWER_ITERATIONS):
            projection = centred @ (centred.T @ projection)
        stack += np.split(
            node[projection.argsort()],
            [np.clip((projection < 0).sum(), 1, len(node) - 1)],
        )
    return np.concatenate(leaves)


def solve_xirr(
    cash_flows: pa.Array, min_rate: float, max_rate: float, tolerance: float
) -> pa.Array:
    """Solve for the XIRR of each list of (date, cash) by bisection: an annual rate at which the NPV is 0.

    The result is null unless the NPV has opposite signs at ``min_rate`` and ``max_rate``.
    """
    num_series = len(cash_flows)
    dates, cash = cash_flows.flatten().flatten()
    is_nonzero = cash.to_numpy() != 0
    series_idx = np.repeat(
        np.arange(num_series), cash_flows.value_lengths().to_numpy()
    )[is_nonzero]
    amount = cash.to_numpy()[is_nonzero]
    age = -dates.cast(pa.int32()).to_numpy()[is_nonzero] / DAYS_PER_YEAR
    max_age = np.full(num_series, -np.inf)
    min_age = np.full(num_series, np.inf)
    np.maximum.at(max_age, series_idx, age)
    np.minimum.at(min_age, series_idx, age)

    def npv_sign(rate: np.ndarray) -> np.ndarray:
        # Dividing by the largest growth factor preserves the sign and prevents overflow.
        log_growth = np.log1p(rate)
        ref_age = np.where(log_growth > 0, max_age, min_age)
        return np.sign(
            np.bincount(
                series_idx,
                amount * np.exp((age - ref_age[series_idx]) * log_growth[series_idx]),
                num_series,
            )
        )

    low = np.full(num_series, min_rate)
    high = np.full(num_series, max_rate)
    low_sign = npv_sign(low)
    is_bracketed = low_sign * npv_sign(high) < 0
    for _ in range(int(np.ceil(np.log2((max_rate - min_rate) / tolerance)))):
        mid = (low + high) / 2
        root_is_above = npv_sign(mid) == low_sign
        low = np.where(root_is_above, mid, low)
        high = np.where(root_is_above, high, mid)
    return pa.array((low + high) / 2, mask=~is_bracketed)


def trailing_percentiles(
    series: pa.Array, window_days: int, fraction: float
) -> pa.Array:
    """Compute the interpolated percentile of the preceding ``window_days`` for each entry of (date, value) lists.

    Lists must be sorted by date. The result is null until there is a full window of history, and for empty windows.
    """
    results = []
    for entries in series:
        dates, values = entries.values.flatten()
        days = dates.cast(pa.int32()).to_numpy()
        values = values.to_numpy()
        starts = np.searchsorted(days, days - window_days)
        sizes = np.arange(len(days)) - starts
        valid_idx = np.flatnonzero((days - window_days >= days[:1]) & (sizes > 0))
        offsets = np.arange(sizes.max(initial=0))
        windows = values.take(starts[valid_idx, None] + offsets, mode="clip")
        sorted_windows = np.sort(
            np.where(offsets < sizes[valid_idx, None], windows, np.inf)
        )
        position, rows = fraction * (sizes[valid_idx] - 1), np.arange(len(valid_idx))
        lower, upper = (
            sorted_windows[rows, round_fn(position).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        percentiles = np.full(len(days), np.nan)
        percentiles[valid_idx] = lower + (upper - lower) * (position % 1)
        results.append(pa.array(percentiles, mask=np.isnan(percentiles)))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, results)], dtype=np.int32), pa.concat_arrays(results)
    )


def rolling_mad_scores(series: pa.Array, window: int, min_mad: float) -> pa.Array:
    """Score each list entry as (value - median) / MAD (median absolute deviation) of the preceding ``window`` entries.

    The score is null until the window is full, and where the MAD is at most ``min_mad``.
    """
    results = []
    for entries in series:
        values = entries.values.to_numpy()
        scores = np.full(len(values), np.nan)
        if len(values) > window:
            trailing_windows = np.lib.stride_tricks.sliding_window_view(
                values[:-1], window
            )
            median = np.median(trailing_windows, axis=1)
            mad = np.median(np.abs(trailing_windows - median[:, None]), axis=1)
            np.divide(
                values[window:] - median, mad, out=scores[window:], where=mad > min_mad
            )
        results.append(pa.array(scores, mask=np.isnan(scores)))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, results)], dtype=np.int32), pa.concat_arrays(results)
    )


def fit_mixtures(series: pa.Array, factors: np.ndarray) -> pa.StructArray:
    """Fit each list as a convex combination of the rows of ``factors``, using least squares on centred values.

    Lists must be non-constant and of equal length. Returns ``weights``, ``fund_variance`` and ``r_squared`` per list.
    """
    targets = series.flatten().to_numpy().reshape(len(series), -1)
    targets, factors = (
        rows - rows.mean(axis=1, keepdims=True) for rows in (targets, factors)
    )
    gram = factors @ factors.T
    cross_products = targets @ factors.T
    total_ss = (targets * targets).sum(axis=1)
    weights = np.array(
        [
            min_norm_point_weights((gram - row - row[:, None]) / ss + 1)
            for row, ss in zip(cross_products, total_ss)
        ]
    )
    unexplained_ratio = np.square(targets - weights @ factors).sum(axis=1) / total_ss
    weight_lists = pa.ListArray.from_arrays(
        np.arange(len(weights) + 1, dtype=np.int32) * len(factors), weights.ravel()
    )
    fields = {
        "weights": weight_lists,
        "fund_variance": total_ss / targets.shape[1],
        "r_squared": 1 - unexplained_ratio,
    }
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def min_norm_point_weights(gram: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """Return the weights of the minimum-norm point in the convex hull of points with this Gram matrix (Wolfe, 1976).

    Each iteration adds the point with the smallest gradient to the active set, then moves towards the minimum-norm
    point of the set's affine hull. Points whose weight would become negative are removed from the set.
    """
    weights = np.zeros(len(gram))
    weights[gram.diagonal().argmin()] = 1
    prev_sq_norm = np.inf
    while True:
        gradient = gram @ weights
        sq_norm = weights @ gradient
        if (
            sq_norm - gradient.min() <= tolerance
            or not tolerance < sq_norm < prev_sq_norm
        ):
            return weights / weights.sum()
        prev_sq_norm = sq_norm
        active_set = np.union1d(np.flatnonzero(weights), gradient.argmin())
        while True:
            shifted_gram = gram[np.ix_(active_set, active_set)] + sq_norm
            scale = shifted_gram.diagonal() ** -0.5
            solution = (
                np.linalg.lstsq(
                    shifted_gram * scale * scale[:, None], scale, rcond=None
                )[0]
                * scale
            )
            direction = solution / solution.sum() - weights[active_set]
            max_steps = np.divide(
                weights[active_set],
                -direction,
                out=np.full(len(active_set), np.inf),
                where=direction < 0,
            )
            weights[active_set] = np.maximum(
                weights[active_set] + min(max_steps.min(), 1) * direction, 0
            )
            if max_steps.min() >= 1:
                break
            weights[active_set[max_steps.argmin()]] = 0
            active_set = np.delete(active_set, max_steps.argmin())


def worst_scenario_pnl(holdings: pa.Table, scenarios: pa.Table, k: int) -> pa.Table:
    """Return each investor's ``k`` worst scenario P&Ls, where P&L is the sum of market value times return.

    ``lowest`` holds those P&Ls in ascending order, and ``tied`` counts the remaining scenarios tied with the last one.
    ``scenarios`` has one equal-length ``returns`` list per fund. Holdings in other funds are ignored.
    """
    holdings = holdings.filter(pc.is_in(holdings["amfi_code"], scenarios["amfi_code"]))
    investors = pc.unique(holdings["investor_id"])
    if not len(holdings):
        empty_columns = {
            "lowest": pa.array([], pa.list_(pa.float64())),
            "tied": pa.array([], pa.int64()),
        }
        return pa.table({"investor_id": investors, **empty_columns})
    returns = (
        pc.list_flatten(scenarios["returns"]).to_numpy().reshape(len(scenarios), -1)
    )
    investor_idx = pc.index_in(holdings["investor_id"], investors).to_numpy()
    fund_idx = pc.index_in(holdings["amfi_code"], scenarios["amfi_code"]).to_numpy()
    market_values = holdings["market_value_inr"].to_numpy()
    sort_order = np.argsort(investor_idx, kind="stable")
    sizes = np.bincount(investor_idx)
    k = min(k, returns.shape[1])
    starts = np.cumsum(sizes) - sizes
    worst_pnl = np.empty((len(sizes), k))
    tie_counts = np.empty(len(sizes), np.int64)
    for size in np.unique(sizes):
        same_size_idx = np.flatnonzero(sizes == size)
        batch_size = max(HOLDINGS_BATCH_SIZE // size, 1)
        for batch in np.split(
            same_size_idx, range(batch_size, len(same_size_idx), batch_size)
        ):
            holding_idx = sort_order[starts[batch] + np.arange(size)[:, None]]
            chunks = np.split(
                holding_idx, range(HOLDINGS_BATCH_SIZE, size, HOLDINGS_BATCH_SIZE)
            )
            pnl = np.sort(
                sum(
                    (returns[fund_idx[chunk]] * market_values[chunk, None]).sum(axis=0)
                    for chunk in chunks
                )
            )
            worst_pnl[batch], tie_counts[batch] = pnl[:, :k], (
                pnl[:, k:] == pnl[:, [k - 1]]
            ).sum(axis=1)
    pnl_lists = pa.ListArray.from_arrays(
        np.arange(0, worst_pnl.size + 1, k), worst_pnl.ravel()
    )
    return pa.table({"investor_id": investors, "lowest": pnl_lists, "tied": tie_counts})


def group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines (file, place, text) of an input split into blocks of about ``block_bytes``.

    Each block keeps the ``place`` of its first line.
    """
    for lines in filter(len, batches):
        file, text = lines["file"], lines["text"]
        size_bucket = (
            np.cumsum(pc.binary_length(text).to_numpy() + 1, dtype=np.int64)
            // block_bytes
        )
        is_new_file = pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        is_new_split = np.diff(lines["place"].field("major").to_numpy()) != 0
        starts = np.flatnonzero(
            np.append(True, is_new_file | is_new_split | (np.diff(size_bucket) != 0))
        )
        blocks = pa.ListArray.from_arrays(np.append(starts, len(lines)), text)
        block_text = pc.binary_join(blocks, pa.scalar(b"\n", text.type))
        yield pa.record_batch(
            {
                "file": file.take(starts),
                "place": lines["place"].take(starts),
                "text": block_text,
            }
        )
