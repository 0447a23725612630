"""Main-text extraction with a conditional random field (CRF) over a page's DOM tree.

A node is labelled 1 if it or any descendant contains main text. Each parent-child edge has a potential for every label
pair, which is log-linear in the child's features. An upward and a downward pass of sum-product message passing give
the exact marginal probability that each text block is main text. Training maximises the likelihood of labelled pages,
using the same messages to compute the gradient.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import Ragged, flatten_lists, iter_text_slices
from fundloom.llm.frames import (
    make_struct_array,
    make_text_udf,
    clean_text,
    expand_struct,
)
from fundloom.llm.page_tree import (
    NUM_FEATURES,
    group_nodes_by_depth,
    parse_pages,
    subtree_sums,
)

BLOCK_SEPARATOR = "\n\n"

_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class ExtractionModel:
    """CRF feature weights for a node having label 1, with one column per parent label.

    Label 0 has the same potential under both parent labels. Otherwise, small uncertainties about individual paragraphs
    would accumulate into a penalty on the whole page.
    """

    weights: np.ndarray


def train_extraction(
    labelled: DataFrame,
    sample_pages: int = 2000,
    penalty: float = 1.0,
    iterations: int = 80,
) -> ExtractionModel:
    """Fit the model on pages with ``html`` and ground-truth main ``text``, whose blocks are separated by blank lines.

    Training uses the ``sample_pages`` pages with the lowest hashes. They are parsed on the executors, and only node
    features are collected to the driver. ``penalty`` is the L2 regularisation strength. Nulls in either column are
    treated as empty, and duplicate rows count once. An empty input yields a zero-weight model that extracts nothing.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["html"])
        ):
            forest = parse_pages(pages["html"].to_pylist())
            blocks = (text.split(BLOCK_SEPARATOR) for text in pages["text"].to_pylist())
            ground_truth = [
                {" ".join(block.split()) for block in page} for page in blocks
            ]
            is_main_text = np.array(
                [
                    text in ground_truth[page]
                    for page, text in zip(forest.pages, forest.texts)
                ]
            )
            yield pa.record_batch(
                {
                    "back": np.arange(len(is_main_text)) - forest.parents,
                    "depth": forest.depths,
                    "label": subtree_sums(
                        is_main_text,
                        forest.parents,
                        group_nodes_by_depth(forest.depths),
                    )
                    > 0,
                    "features": Ragged(
                        forest.features.ravel(),
                        np.arange(len(is_main_text) + 1) * NUM_FEATURES,
                    ).to_arrow(),
                }
            )

    pages = labelled.select(
        clean_text("html").alias("html"), clean_text().alias("text")
    )
    row_hash = F.xxhash64("html", "text")
    hash_cutoff = (
        pages.select(row_hash.alias("lot"))
        .orderBy("lot")
        .limit(sample_pages)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = pages.where(row_hash <= F.lit(hash_cutoff)).distinct()
    nodes = sample.mapInArrow(
        featurize, "back bigint, depth bigint, label boolean, features array<float>"
    ).toArrow()
    if not nodes.num_rows:
        return ExtractionModel(np.zeros((NUM_FEATURES, 2)))

    features = flatten_lists(nodes["features"]).reshape(-1, NUM_FEATURES)
    labels = nodes["label"].to_numpy().astype(np.int64)
    node_indices = np.arange(len(labels))
    depths = nodes["depth"].to_numpy()
    parents = np.where(depths > 0, node_indices - nodes["back"].to_numpy(), -1)
    nodes_by_depth = group_nodes_by_depth(depths)
    observed = node_indices, np.where(depths > 0, labels[parents], 1), labels

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = _compute_potentials(features, weights)
        pair_marginals, log_partition = sum_product(potentials, parents, nodes_by_depth)
        pair_marginals[observed] -= 1
        gradient = (
            features.T @ pair_marginals[:, :, 1].astype(np.float32)
        ).ravel() + penalty * weights
        return (
            log_partition
            - potentials[observed].sum()
            + penalty * (weights @ weights) / 2,
            gradient,
        )

    return ExtractionModel(
        _minimize_lbfgs(
            compute_loss_and_gradient, np.zeros(NUM_FEATURES * 2), iterations
        ).reshape(NUM_FEATURES, 2)
    )


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, its ``n_chars`` and its blocks' ``marginals``.

    A block is kept if its marginal exceeds ``min_marginal``. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined in document order by a blank line. Scripts, styles,
    controls and hidden elements are always excluded.

    All rows are kept and only ``html`` is read; existing columns with the output names are overwritten. Null is treated
    as empty, a page without main text yields an empty string, and malformed or truncated markup is parsed best-effort.
    """

    def extract_batch(html: pa.Array) -> pa.StructArray:
        forest = parse_pages(html.to_pylist())
        pair_marginals, _ = sum_product(
            _compute_potentials(forest.features, model.weights),
            forest.parents,
            group_nodes_by_depth(forest.depths),
        )
        marginals = pair_marginals[:, :, 1].sum(axis=1)
        selected_nodes = np.flatnonzero(marginals > min_marginal + 1e-9)
        blocks = np.array(
            [node for node in selected_nodes.tolist() if forest.texts[node]], np.int64
        )
        blocks_by_page = Ragged.of_lengths(
            blocks, np.bincount(forest.pages[blocks], minlength=len(html))
        )
        texts = [
            BLOCK_SEPARATOR.join(forest.texts[node] for node in nodes)
            for nodes in blocks_by_page.rows()
        ]
        marginals = Ragged(marginals[blocks], blocks_by_page.offsets).to_arrow()
        return make_struct_array(
            text=texts, n_chars=list(map(len, texts)), marginals=marginals
        )

    extract_udf = make_text_udf(
        extract_batch, "text string, n_chars bigint, marginals array<double>"
    )
    return expand_struct(pages, extract_udf(clean_text("html")))


def sum_product(
    potentials: np.ndarray, parents: np.ndarray, nodes_by_depth: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each node's joint marginals over (parent label, node label), and the log partition function.

    ``potentials[node, parent_label, node_label]`` is in log space. Roots have parent -1, which always has label 1.
    """
    child_message_sums = np.zeros((len(parents) + 1, 2))
    upward_messages = np.zeros((len(parents), 2))
    levels = [np.flatnonzero(parents < 0), *nodes_by_depth]
    for nodes in reversed(levels):
        scores = potentials[nodes] + child_message_sums[nodes, None, :]
        upward_messages[nodes] = message = np.logaddexp(
            scores[:, :, 0], scores[:, :, 1]
        )
        for label in (0, 1):
            np.add.at(child_message_sums[:, label], parents[nodes], message[:, label])

    pair_marginals = np.exp(
        potentials + child_message_sums[:-1, None, :] - upward_messages[:, :, None]
    )
    marginals = np.tile([0.0, 1.0], (len(parents) + 1, 1))
    for nodes in levels:
        pair_marginals[nodes] = joint = (
            pair_marginals[nodes] * marginals[parents[nodes], :, None]
        )
        marginals[nodes] = joint[:, 0] + joint[:, 1]
    return pair_marginals, float(child_message_sums[-1, 1])


def _compute_potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    potentials = np.zeros((len(features), 2, 2))
    potentials[:, :, 1] = features @ weights.reshape(NUM_FEATURES, 2).astype(np.float32)
    return potentials


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1]
            if history
            else (gradient / (1 + np.linalg.norm(gradient)), gradient)
        )
        direction *= step @ grad_delta / max(grad_delta @ grad_delta, 1e-300)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        for _ in range(20):
            new_loss, new_gradient = loss_fn(params + direction)
            if (
                new_loss < loss + 1e-4 * (gradient @ direction)
                and direction @ (new_gradient - gradient) > 0
            ):
                break
            direction /= 2
        else:
            break
        history = [*history, (direction, new_gradient - gradient)][
            -_LBFGS_HISTORY_SIZE:
        ]
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
