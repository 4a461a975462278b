"""A generative label model that infers a latent label from noisy, correlated voters.

Given the label, each vote depends on at most one other, so the dependencies form a forest (Chow
and Liu, 1968). This avoids double-counting redundant voters. The forest structure and its
probabilities are fitted by expectation-maximisation (EM) over the distinct vote patterns in the
corpus. Labelled rows use their observed label.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from stationflow.llm.corpus import sum_over_batches

# Initial values for EM: the prior odds of a positive label, and the likelihood ratio per vote.
_FIRST_ODDS, _FIRST_VOTE_RATIO = 0.01, 1000.0
# Fraction of a voter's entropy that another must explain, given the label, to add an edge.
_STRONG_DEPENDENCY_THRESHOLD = 1 / 3
# Total unlabelled weight is capped at this fraction of the labelled rows or at this many rows,
# whichever is larger.
_UNLABELLED_SHARE, _UNLABELLED_ROWS = 0.02, 100

# Maps a vote matrix to each row's probability that the label is 1.
PosteriorFn = Callable[[np.ndarray], np.ndarray]


def vote_matrix(votes: pa.Array, n_voters: int) -> np.ndarray:
    """Convert lists of the voters that fired into a binary indicator matrix."""
    matrix = np.zeros((len(votes), n_voters), np.int64)
    matrix[votes.value_parent_indices().to_numpy(), votes.flatten().to_numpy()] = 1
    return matrix


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _pairwise_contingency_tables(moments: np.ndarray) -> np.ndarray:
    """Build a 2x2 contingency table for each label and voter pair from the vote moments."""
    n_rows = moments[:, :1, :1]
    vote_counts = moments[:, 0, 1:]
    both = moments[:, 1:, 1:]
    first_only = vote_counts[:, :, None] - both
    second_only = vote_counts[:, None, :] - both
    cells = np.stack(
        [n_rows - first_only - second_only - both, second_only, first_only, both],
        axis=-1,
    )
    return np.maximum(cells, 0).reshape(*both.shape, 2, 2)


def _learn_dependency_forest(tables: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum mutual information spanning forest.

    A root is its own parent. Weak dependencies are pruned; otherwise the forest could explain all
    agreement between voters, leaving no signal for learning the latent label.
    """
    eps = 1e-12
    marginal_product = tables.sum(-1, keepdims=True) * tables.sum(-2, keepdims=True)
    scaled_joint = tables * tables.sum((-1, -2), keepdims=True)
    mutual_info = (
        (tables * np.log((scaled_joint + eps) / (marginal_product + eps)))
        .sum((0, -1, -2))
        .round(6)
    )
    entropies = mutual_info.diagonal()
    mutual_info = mutual_info * (
        mutual_info
        > _STRONG_DEPENDENCY_THRESHOLD * np.minimum.outer(entropies, entropies)
    )
    parents = np.arange(len(mutual_info))
    unvisited = np.arange(len(mutual_info))
    best_weights = np.zeros(len(mutual_info))
    while len(unvisited):
        node = unvisited[np.argmax(best_weights[unvisited])]
        unvisited = unvisited[unvisited != node]
        improved = unvisited[mutual_info[unvisited, node] > best_weights[unvisited]]
        parents[improved], best_weights[improved] = node, mutual_info[improved, node]
    return parents


def _downweight_unlabelled(patterns: DataFrame) -> DataFrame:
    """Downweight unlabelled rows to a small fraction of the labelled ones (Nigam et al., 2000).

    A forest cannot capture every dependency, such as mutually exclusive voters for different
    languages. At full weight, a large corpus would push the latent label to model those instead.
    """
    n_rows = dict(patterns.groupBy(isnotnull("label")).sum("count").collect())
    if len(n_rows) < 2:
        return patterns
    scale = min(
        1.0, max(_UNLABELLED_SHARE * n_rows[True], _UNLABELLED_ROWS) / n_rows[False]
    )
    weight = when(isnull("label"), scale).otherwise(1.0)
    return patterns.withColumn("count", col("count") * weight)


def _initial_posterior(parents: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return an initial posterior that increases with the number of trees where a voter fired."""
    for _ in range(len(parents).bit_length()):
        parents = parents[parents]
    n_trees = (votes @ np.eye(len(parents))[parents] > 0).sum(1)
    return _sigmoid(np.log(_FIRST_ODDS) + np.log(_FIRST_VOTE_RATIO) * n_trees)


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters, including each voter's estimated ``precision``.

    ``likelihoods`` is indexed by ``[label, voter, parent_vote, vote]``.
    """

    prior: float
    parents: np.ndarray
    likelihoods: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls, patterns: DataFrame, n_voters: int, max_steps: int = 25
    ) -> "LabelModel":
        """Fit to rows of ``votes`` (the voters that fired), ``label`` (0, 1 or null), ``count``."""
        patterns = _downweight_unlabelled(patterns)

        def run_em_step(beliefs: PosteriorFn) -> "LabelModel":
            moments_fn = partial(_expected_moments, beliefs, n_voters)
            return cls.of(
                sum_over_batches(patterns, moments_fn, (2, n_voters + 1, n_voters + 1))
            )

        # A uniform posterior learns only the forest. The initial posterior counts each tree once.
        initial_parents = run_em_step(lambda votes: np.full(len(votes), 0.5)).parents
        model = run_em_step(partial(_initial_posterior, initial_parents))
        for _ in range(max_steps):
            prev_model = model
            model = run_em_step(model.posterior)
            if abs(model.precision - prev_model.precision).max() <= 5e-3:
                break
        return model

    @classmethod
    def of(cls, moments: np.ndarray) -> "LabelModel":
        """Run the M-step, smoothing each estimate toward the next coarser one (pseudocount 1)."""
        n_rows = moments[:, 0, :1]
        vote_counts = moments[:, 0, 1:]
        marginal_rates = (vote_counts.sum(0) + 0.5) / (n_rows.sum() + 1)
        rates = (vote_counts + marginal_rates) / (n_rows + 1)
        probs_by_label = np.stack([1 - rates, rates], axis=-1)[:, :, None, :]
        tables = _pairwise_contingency_tables(moments)
        parents = _learn_dependency_forest(tables)
        voters = np.arange(vote_counts.shape[1])
        parent_tables = tables[:, parents, voters]
        parent_tables[:, parents == voters] = 0
        likelihoods = (parent_tables + probs_by_label) / (
            parent_tables.sum(-1, keepdims=True) + 1
        )
        prior = float((n_rows[1, 0] + 0.5) / (n_rows.sum() + 1))
        return cls(
            prior,
            parents,
            likelihoods,
            (vote_counts[1] + prior) / (vote_counts.sum(0) + 1),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of a ``vote_matrix``."""
        voters = np.arange(votes.shape[1])
        log_lik_neg, log_lik_pos = np.log(
            self.likelihoods[:, voters, votes[:, self.parents], votes]
        )
        return _sigmoid(
            np.log(self.prior / (1 - self.prior)) + (log_lik_pos - log_lik_neg).sum(1)
        )


def soft_labels(
    beliefs: PosteriorFn, votes: np.ndarray, observed_labels: pa.Array
) -> np.ndarray:
    """Return each row's observed label, falling back to the posterior given its votes."""
    labels = observed_labels.fill_null(-1).to_numpy()
    return np.where(labels >= 0, labels, beliefs(votes))


def _expected_moments(
    beliefs: PosteriorFn, n_voters: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Run the E-step: compute the expected sum of outer products of ``[1, votes]`` per label."""
    votes = vote_matrix(batch["votes"], n_voters)
    pos_probs = soft_labels(beliefs, votes, batch["label"])
    counts = batch["count"].to_numpy()
    features = np.column_stack([np.ones(len(votes)), votes])
    return np.stack(
        [
            features.T * (counts * probs) @ features
            for probs in (1 - pos_probs, pos_probs)
        ]
    )
