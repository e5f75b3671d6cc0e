"""Estimate labelling function reliability from votes alone (Dawid and Skene, 1979).

Each labelling function votes good, votes bad or abstains, independently of the others given the
true class. Expectation-maximisation alternates between the class posterior of each vote pattern
and the class-conditional vote probabilities. Fitting only requires the count of each pattern.
"""

from dataclasses import dataclass

import numpy as np

from loanlens.llm.arrays import sigmoid

BAD, ABSTAIN, GOOD = -1, 0, 1

# Prior pseudo-counts (bad, abstain, good) for each labelling function on bad and good documents.
# They prevent label switching and provide a fallback when a class is absent from the corpus.
_PRIOR_VOTES = np.array([[3.0, 1.5, 0.5], [0.1, 2.4, 2.5]])
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """Fitted Dawid-Skene model.

    ``chances[class, function, vote + 1]`` is P(vote | class), where class 0 is bad and 1 is good.
    """

    chances: np.ndarray
    good_share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        weights = np.log(self.chances[1] / self.chances[0])
        log_likelihood_ratio = weights[np.arange(len(weights)), votes + 1].sum(axis=1)
        return sigmoid(
            log_likelihood_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.chances[0]
        joint_good = self.good_share * self.chances[1]
        p_correct = joint_bad[:, BAD + 1] + joint_good[:, GOOD + 1]
        return p_correct / (p_correct + joint_bad[:, GOOD + 1] + joint_good[:, BAD + 1])


def _maximization_step(
    patterns: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    class_counts = np.stack([1 - posterior, posterior]) * counts
    one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    vote_counts = (
        np.tensordot(class_counts, one_hot_votes, axes=1) + _PRIOR_VOTES[:, None, :]
    )
    good_prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
    return LabelModel(
        vote_counts / vote_counts.sum(axis=2, keepdims=True), float(good_prior)
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts, starting from the majority vote.

    Documents with at least one good vote and no bad votes are clamped to the good class. Otherwise,
    a corpus with no bad documents would still be split into two classes, for example by length.
    """
    is_unanimous_good = (patterns == GOOD).any(axis=1) & ~(patterns == BAD).any(axis=1)
    posterior = sigmoid(2.0 * patterns.sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(
            patterns, counts, np.where(is_unanimous_good, 1.0, posterior)
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=_TOLERANCE):
            return model
    raise RuntimeError(f"The label model did not converge in {_MAX_ITERATIONS} steps.")
