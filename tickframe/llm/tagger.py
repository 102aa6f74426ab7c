"""Character tagger: a bidirectional LSTM with conditional random field transitions, in numpy.

It is small on purpose. Windows of characters are tagged in batches, and the best
tag path of a window comes from the Viterbi algorithm.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_weights(signs: int, tags: int, hidden: int, seed: int) -> Weights:
    """Random weights for ``signs`` character classes and ``tags`` tags."""
    random = np.random.default_rng(seed)
    weights = {"out": random.normal(0, 0.2, (2 * hidden, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for side in ("ahead", "back"):
        bias = np.zeros(4 * hidden)
        bias[hidden:2 * hidden] = 1.0  # remember at first
        weights |= {f"{side}_in": random.normal(0, 0.3, (signs, 4 * hidden)) + bias,
                    f"{side}_state": random.normal(0, 0.2, (hidden, 4 * hidden))}
    return weights


def run_lstm(signs: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states ``(time, batch, hidden)`` for ``signs`` ``(time, batch)``, and what the gradient needs."""
    steps, batch = signs.shape
    n = state.shape[0]
    h, c = np.zeros((batch, n), inputs.dtype), np.zeros((batch, n), inputs.dtype)
    out, kept = np.empty((steps, batch, n), inputs.dtype), []
    for t in range(steps):
        gates = inputs[signs[t]] + h @ state
        gate, new = sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
        before, last = c, h
        c = gate[:, n:2 * n] * c + gate[:, :n] * new
        squashed = np.tanh(c)
        h = gate[:, 2 * n:] * squashed
        out[t] = h
        kept.append((gate, new, before, squashed, last))
    return out, kept


def lstm_gradient(signs: np.ndarray, inputs: np.ndarray, state: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and state weights."""
    n = state.shape[0]
    d_inputs, d_state = np.zeros_like(inputs), np.zeros_like(state)
    d_h = d_c = np.zeros_like(d_out[0])
    for t in range(len(signs) - 1, -1, -1):
        gate, new, before, squashed, last = kept[t]
        take, hold, show = gate[:, :n], gate[:, n:2 * n], gate[:, 2 * n:]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * show * (1 - squashed ** 2)
        d_gates = np.concatenate([d_c * new, d_c * before, d_h * squashed], 1) * gate * (1 - gate)
        d_gates = np.concatenate([d_gates, d_c * take * (1 - new ** 2)], 1)
        np.add.at(d_inputs, signs[t], d_gates)
        d_state += last.T @ d_gates
        d_h, d_c = d_gates @ state.T, d_c * hold
    return d_inputs, d_state


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def tag_scores(signs: np.ndarray, w: Weights) -> tuple[np.ndarray, tuple]:
    """Score of each tag at each place, ``(time, batch, tags)``."""
    ahead, kept_ahead = run_lstm(signs, w["ahead_in"], w["ahead_state"])
    back, kept_back = run_lstm(signs[::-1], w["back_in"], w["back_state"])
    hidden = np.concatenate([ahead, back[::-1]], 2)
    return hidden @ w["out"] + w["out_bias"], (hidden, kept_ahead, kept_back)


def loss_and_gradient(signs: np.ndarray, tags: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the tag paths under the random field, and its gradient."""
    steps, batch = signs.shape
    scores, (hidden, kept_ahead, kept_back) = tag_scores(signs, w)
    moves, everyone = w["moves"], np.arange(batch)
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, steps):
        forward[t] = scores[t] + log_sum(forward[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        backward[t] = log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
    total = log_sum(forward[-1], 1)
    d_scores = np.exp(forward + backward - total[None, :, None])
    d_moves = np.zeros_like(moves)
    path = scores[0, everyone, tags[0]].copy()
    for t in range(1, steps):
        pair = forward[t - 1][:, :, None] + moves + (scores[t] + backward[t])[:, None, :] - total[:, None, None]
        d_moves += np.exp(pair).sum(0)
        np.add.at(d_moves, (tags[t - 1], tags[t]), -1)
        path += scores[t, everyone, tags[t]] + moves[tags[t - 1], tags[t]]
    np.add.at(d_scores, (np.arange(steps)[:, None], everyone[None, :], tags), -1)
    d_scores /= batch
    gradient = {"moves": d_moves / batch, "out": np.einsum("tbh,tbk->hk", hidden, d_scores), "out_bias": d_scores.sum((0, 1))}
    d_hidden = d_scores @ w["out"].T
    n = w["ahead_state"].shape[0]
    gradient["ahead_in"], gradient["ahead_state"] = lstm_gradient(signs, w["ahead_in"], w["ahead_state"], kept_ahead, d_hidden[:, :, :n])
    gradient["back_in"], gradient["back_state"] = lstm_gradient(signs[::-1], w["back_in"], w["back_state"], kept_back, d_hidden[::-1, :, n:])
    return float((total - path).mean()), gradient


def train_tagger(signs: np.ndarray, tags: np.ndarray, classes: int, kinds: int, hidden: int = 16, rounds: int = 12, batch: int = 64,
                 rate: float = 0.02, seed: int = 1) -> Weights:
    """Weights fitted to windows ``(time, windows)`` and their tags, by Adam."""
    w = new_weights(classes, kinds, hidden, seed)
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    random, step = np.random.default_rng(seed), 0
    for turn in range(rounds):
        order = random.permutation(signs.shape[1])
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            _, gradient = loss_and_gradient(signs[:, part], tags[:, part], w)
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradient.values()))
            step += 1
            for k, g in gradient.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                w[k] -= rate * 0.8 ** turn * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}


def best_tags(signs: np.ndarray, w: Weights) -> np.ndarray:
    """Most likely tag path of each window, ``(time, windows)``."""
    scores, _ = tag_scores(signs, w)
    steps, batch, _ = scores.shape
    best, origin = scores[0], []
    for t in range(1, steps):
        reach = best[:, :, None] + w["moves"]
        origin.append(reach.argmax(1))
        best = reach.max(1) + scores[t]
    path = np.empty((steps, batch), dtype=np.int64)
    path[-1] = best.argmax(1)
    for t in range(steps - 2, -1, -1):
        path[t] = origin[t][np.arange(batch), path[t + 1]]
    return path
