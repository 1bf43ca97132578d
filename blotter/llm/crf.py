"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) for main content extraction.

A label sequence's score is the sum of its content blocks' feature weights and a transition weight per adjacent pair.
There are two transition matrices: one within a container, where labels tend to persist, and one between containers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.fitting import SparseBinaryMatrix, dot, minimize
from blotter.llm.html_blocks import Block


@dataclass(frozen=True)
class BlockModel:
    """CRF feature weights and ``transitions[continues][previous label][label]``, where label 1 is main content."""

    transitions: list[list[list[float]]]
    weights: dict[str, float]

    def score(self, block: Block) -> float:
        """Return the emission score for labelling this block as main content."""
        return sum(filter(None, map(self.weights.get, block.features)))

    def viterbi(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence. Ties favour boilerplate, from the last block backwards."""
        if not blocks:
            return []
        boilerplate_score = 0.0
        content_score = self.score(blocks[0])
        backpointers = []
        for block in blocks[1:]:
            (stay_boilerplate, enter_content), (leave_content, stay_content) = (
                self.transitions[block.continues]
            )
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                content_score + leave_content,
            )
            to_content = (
                boilerplate_score + enter_content,
                content_score + stay_content,
            )
            backpointers.append(
                (to_boilerplate[1] > to_boilerplate[0], to_content[1] > to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + self.score(block)
        labels = [content_score > boilerplate_score]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    pages: Sequence[Sequence[Block]], labels: Sequence[bool], l2_penalty: float
) -> BlockModel:
    """Fit a CRF by L2-regularised maximum likelihood. ``labels`` has one entry per block of ``pages``, in order.

    Only features that occur on at least two pages are used.
    """
    page_counts = Counter(
        feature
        for page in pages
        for feature in {name for block in page for name in block.features}
    )
    feature_ids = {
        feature: index
        for index, feature in enumerate(
            sorted(name for name in page_counts if page_counts[name] > 1)
        )
    }
    blocks = [block for page in pages for block in page]
    block_feature_ids = [
        [feature_ids[name] for name in block.features if name in feature_ids]
        for block in blocks
    ]
    features = SparseBinaryMatrix(block_feature_ids, len(feature_ids))
    transition_types = np.array([block.continues for block in blocks], np.intp)
    targets = np.array(labels, np.intp)
    positions = np.array(
        [position for page in pages for position in range(len(page))], np.intp
    )
    transition_rows = np.flatnonzero(positions)
    observed_counts = np.zeros((2, 2, 2))
    np.add.at(
        observed_counts,
        (
            transition_types[transition_rows],
            targets[transition_rows - 1],
            targets[transition_rows],
        ),
        1,
    )
    # Group blocks by position to vectorise each forward-backward step across pages.
    rows_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))[:-1]
    )[1:]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:8].reshape(2, 2, 2)
        scores = features.times(params[8:, None])[:, 0]
        log_partition, content_probs, pair_probs = _forward_backward(
            scores, np.exp(transitions)[transition_types], rows_by_position
        )
        expected_counts = np.stack(
            [
                pair_probs[transition_types == transition_type].sum(axis=0)
                for transition_type in (0, 1)
            ]
        )
        gradient = np.append(
            expected_counts - observed_counts,
            features.transposed_times((content_probs - targets)[:, None]),
        )
        loss = (
            log_partition - dot(scores, targets) - (transitions * observed_counts).sum()
        )
        return (
            loss + l2_penalty / 2 * dot(params, params),
            gradient + l2_penalty * params,
        )

    fitted_params = minimize(objective, 8 + len(feature_ids))
    return BlockModel(
        fitted_params[:8].reshape(2, 2, 2).tolist(),
        dict(zip(feature_ids, fitted_params[8:].tolist(), strict=True)),
    )


def _forward_backward(
    scores: np.ndarray,
    transition_potentials: np.ndarray,
    rows_by_position: list[np.ndarray],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function and the marginal probabilities of content labels and adjacent label pairs."""
    log_norm = np.logaddexp(0, scores)
    emissions = np.exp(np.column_stack([-log_norm, scores - log_norm]))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones(len(scores))
    pair_probs = np.zeros_like(transition_potentials)
    for rows in rows_by_position:
        pair_probs[rows] = (
            forward[rows - 1, :, None]
            * transition_potentials[rows]
            * emissions[rows, None, :]
        )
        scales[rows] = pair_probs[rows].sum(axis=(1, 2))
        forward[rows] = pair_probs[rows].sum(axis=1) / scales[rows, None]
    for rows in reversed(rows_by_position):
        weighted_backward = (emissions[rows] * backward[rows])[:, None, :]
        backward[rows - 1] = (transition_potentials[rows] * weighted_backward).sum(
            axis=2
        ) / scales[rows, None]
    pair_probs *= (backward / scales[:, None])[:, None, :]
    return (
        log_norm.sum() + np.log(scales).sum(),
        forward[:, 1] * backward[:, 1],
        pair_probs,
    )
