"""Record linkage weights, based on Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Client pairs are modeled as a mixture of three classes: same person, housemates and strangers. A two-class
model would misclassify family members as duplicates, since they share a surname, a household and often
demographics. The model is fit on one count per agreement pattern, so the size of its input is independent
of the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Class indices: 0 = same person, 1 = housemates, 2 = strangers.
_NON_MATCH = 2
_INITIAL_MATCH_AGREEMENT = 0.9
# Pseudo-count of pairs assigned to the prior rates, which stabilizes the fit on small extracts.
_PRIOR_PAIRS = 10
_STEPS = 300
_EPSILON = 1e-15


def informative_patterns(num_fields: int) -> list[int]:
    """Return the agreement patterns with at least three fields, as bitmasks where bit i represents field i.

    Pairs that agree on fewer fields are almost all strangers, and are so numerous that even a weak
    correlation between two fields would dominate the signal from the rare classes.
    """
    return [pattern for pattern in range(2**num_fields) if pattern.bit_count() >= 3]


@dataclass(frozen=True)
class MatchModel:
    """Estimated pair counts and per-field agreement rates for each class."""

    clients: int
    pairs: np.ndarray
    agreement: np.ndarray

    @classmethod
    def fit(
        cls,
        num_clients: int,
        field_agreement_counts: Sequence[float],
        superset_counts: Mapping[int, int],
        housemate_prior: Sequence[float | None],
    ) -> MatchModel:
        """Fit the model using expectation-maximization.

        `field_agreement_counts` counts the pairs that agree on each field. `superset_counts` counts those
        that agree on at least the fields of each of the `informative_patterns`. For all other patterns,
        the two rare classes are imputed with their expected counts.

        Where `housemate_prior` is None, housemates agree on that field at the same rate as strangers. At least
        one such field is required, or the housemate and same-person classes are not identifiable.
        """
        num_fields = len(housemate_prior)
        bits = _pattern_bit_matrix(num_fields)
        total_pairs = num_clients * (num_clients - 1) / 2
        field_counts = np.array(field_agreement_counts, dtype=float)
        observed = _exact_counts(superset_counts, num_fields)
        is_informative = np.isin(
            np.arange(2**num_fields), informative_patterns(num_fields)
        )
        chance_rates = field_counts / max(total_pairs, 1)
        prior = np.array(
            [[_INITIAL_MATCH_AGREEMENT] * num_fields, housemate_prior, chance_rates],
            dtype=float,
        )
        by_chance = np.isnan(prior)
        prior = np.where(by_chance, chance_rates, prior)
        model = cls(
            num_clients,
            np.array([num_clients / 20, num_clients / 2, total_pairs]),
            prior.clip(_EPSILON, 1 - _EPSILON),
        )
        for _ in range(_STEPS):
            expected = model.pairs[:, None] * model._likelihoods()
            related = np.where(
                is_informative,
                observed * expected / expected.sum(axis=0).clip(_EPSILON),
                expected,
            )[:_NON_MATCH]
            pair_counts = np.append(
                related.sum(axis=1), total_pairs - related.sum()
            ).clip(0)
            agreements = np.vstack(
                [related @ bits, field_counts - related.sum(axis=0) @ bits]
            ).clip(0)
            rates = (agreements + _PRIOR_PAIRS * prior) / (
                pair_counts[:, None] + _PRIOR_PAIRS
            )
            model = cls(
                num_clients,
                pair_counts,
                np.where(by_chance, rates[_NON_MATCH], rates).clip(
                    _EPSILON, 1 - _EPSILON
                ),
            )
        return model

    def pattern_weights(self) -> list[list[float]]:
        """Return the expected pair count for each class and exact agreement pattern.

        The stranger counts omit the agreement probabilities, so the caller can multiply in value-specific ones.
        """
        expected = self.pairs[:, None] * self._likelihoods()
        disagreement_factors = np.where(
            _pattern_bit_matrix(self.agreement.shape[1]),
            1,
            1 - self.agreement[_NON_MATCH],
        )
        expected[_NON_MATCH] = self.pairs[_NON_MATCH] * disagreement_factors.prod(
            axis=1
        )
        return expected.tolist()

    def patterns_reaching(self, threshold: float) -> list[int]:
        """Return the patterns whose match probability can exceed `threshold`, given sufficiently rare values."""
        person, housemates, _ = np.array(self.pattern_weights())
        return [
            int(pattern)
            for pattern in np.flatnonzero(person > threshold * (person + housemates))
            if pattern
        ]

    def field_weights(self) -> dict[str, list[float]]:
        """Return each field's agreement rates and its log2 agreement and disagreement weights."""
        person, housemates, strangers = self.agreement
        columns = {
            "same_person_rate": person,
            "housemate_rate": housemates,
            "stranger_rate": strangers,
            "agreement_weight": np.log2(person / strangers),
            "disagreement_weight": np.log2((1 - person) / (1 - strangers)),
        }
        return {name: values.tolist() for name, values in columns.items()}

    def _likelihoods(self) -> np.ndarray:
        rates = self.agreement[:, None, :]
        return np.where(
            _pattern_bit_matrix(self.agreement.shape[1]), rates, 1 - rates
        ).prod(axis=2)


def _pattern_bit_matrix(num_fields: int) -> np.ndarray:
    return (np.arange(2**num_fields)[:, None] >> np.arange(num_fields)) & 1


def _exact_counts(superset_counts: Mapping[int, int], num_fields: int) -> np.ndarray:
    """Convert superset counts to exact pattern counts by inclusion-exclusion.

    Uses integer arithmetic because the counts differ by many orders of magnitude.
    """
    counts = [int(superset_counts.get(pattern, 0)) for pattern in range(2**num_fields)]
    for field in range(num_fields):
        for pattern in range(len(counts)):
            if not pattern >> field & 1:
                counts[pattern] -= counts[pattern | 1 << field]
    return np.array(counts, dtype=float)
