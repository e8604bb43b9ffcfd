"""Multiple-instance logistic regression (Viola, Platt and Zhang, 2005) on a bounded sample.

Only bags have labels. An instance is positive with probability
``sigmoid(bias + its features' weights)``. A bag is positive if any instance is, or otherwise with a
constant leak probability. With ``softplus(x) = log(1 + exp(x))``, the noisy-OR becomes a sum:

    P(bag) = 1 - exp(-hazard),   hazard = softplus(leak) + sum of softplus(instance's logit)
"""

from typing import NamedTuple

import numpy as np

_STEPS = 300
# Warm up the L1 penalty: weight gradients are negligible while instance probabilities are near 0.
_PENALTY_STEPS = 60
_LEARNING_RATE = 0.3
_START_BIAS, _START_LEAK = -8.0, -4.0


class Bags(NamedTuple):
    """Labelled bags in sparse form, storing only instances with at least one feature.

    Attributes:
        positive: The label of each bag.
        weight: The sample weight of each bag: how many bags in the population it represents.
        plain_instances: The number of featureless instances in each bag.
        bag: The bag index of each stored instance.
        instance: The instance index of each feature occurrence.
        feature: The feature index of each feature occurrence.
    """

    positive: np.ndarray
    weight: np.ndarray
    plain_instances: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-softplus(logits))


def _compute_gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, bias and leak, in that order."""
    weights, (bias, leak) = parameters[:-2], parameters[-2:]
    logits = bias + np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    hazard = softplus(leak) + bags.plain_instances * softplus(bias)
    hazard += np.bincount(bags.bag, softplus(logits), len(hazard))
    grad_hazard = bags.weight * np.where(
        bags.positive, -1 / np.expm1(hazard.clip(1e-9, 50)), 1.0
    )
    grad_logits = grad_hazard[bags.bag] * sigmoid(logits)
    grad_bias = (
        grad_logits.sum() + sigmoid(bias) * (grad_hazard * bags.plain_instances).sum()
    )
    grad_weights = np.bincount(bags.feature, grad_logits[bags.instance], len(weights))
    return np.concatenate(
        [grad_weights, [grad_bias, sigmoid(leak) * grad_hazard.sum()]]
    )


def fit(
    bags: Bags, num_features: int, l1_penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit and return the weights, bias and leak using Adam with linear learning rate decay.

    Weights are non-negative and L1-regularized by ``l1_penalty``, so a feature gets a nonzero
    weight only if it explains bags that other features do not. A weak L2 penalty pulls the bias and
    leak towards their initial values, which keeps them finite on any sample.
    """
    initial = np.concatenate([np.zeros(num_features), [_START_BIAS, _START_LEAK]])
    parameters = initial.copy()
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, _STEPS + 1):
        gradient = _compute_gradient(bags, parameters)
        gradient[:-2] += l1_penalty * min(step / _PENALTY_STEPS, 1) ** 2
        gradient[-2:] += parameters[-2:] - initial[-2:]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        parameters[:-2] = parameters[:-2].clip(min=0)
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])
