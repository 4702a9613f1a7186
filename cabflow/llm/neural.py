"""A bidirectional LSTM with optional CRF transitions on numpy arrays, for labelling sequences.

Arrays are time-major: (steps, sequences, values). A mask of zeros marks padding, where the state is
reset, so that a sequence gets the same scores in any batch.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(inputs: int, hidden: int, labels: int, seed: int, scale: float = 0.1) -> Params:
    rng = np.random.default_rng(seed)
    make = lambda *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    params = {"out": make(2 * hidden, labels), "out_b": np.zeros(labels, np.float32), "trans": np.zeros((labels, labels), np.float32)}
    for side in "fb":
        params |= {f"in_{side}": make(inputs, 4 * hidden), f"rec_{side}": make(hidden, 4 * hidden), f"bias_{side}": np.zeros(4 * hidden, np.float32)}
        params[f"bias_{side}"][hidden : 2 * hidden] = 1  # remember at first
    return params


def _lstm(pre: np.ndarray, rec: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
    steps, n, width = pre.shape
    size = width // 4
    h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
    hs, cs, gates = np.empty((steps, n, size), np.float32), np.empty((steps, n, size), np.float32), np.empty_like(pre)
    for t in range(steps):
        z = pre[t] + h @ rec
        z[:, : 3 * size] *= 0.5
        g = np.tanh(z)
        g[:, : 3 * size] = 0.5 * g[:, : 3 * size] + 0.5  # input, forget and output gates are sigmoids
        c = (g[:, size : 2 * size] * c + g[:, :size] * g[:, 3 * size :]) * mask[t]
        h = g[:, 2 * size : 3 * size] * np.tanh(c)
        hs[t], cs[t], gates[t] = h, c, g
    return hs, (hs, cs, gates, rec, mask)


def _lstm_gradient(dhs: np.ndarray, cache: tuple) -> tuple[np.ndarray, np.ndarray]:
    hs, cs, gates, rec, mask = cache
    steps, n, size = hs.shape
    dpre, drec = np.empty_like(gates), np.zeros_like(rec)
    dh, dc = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
    for t in range(steps - 1, -1, -1):
        i, f, o, g = (gates[t][:, k * size : (k + 1) * size] for k in range(4))
        tanh_c = np.tanh(cs[t])
        dh = dh + dhs[t]
        dc = (dc + dh * o * (1 - tanh_c**2)) * mask[t]
        before = cs[t - 1] if t else np.zeros_like(dc)
        d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        dpre[t] = d
        if t:
            drec += hs[t - 1].T @ d
        dh, dc = d @ rec.T, dc * f
    return dpre, drec


def _project(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inputs times weights; integer inputs are the numbers of one-hot vectors."""
    return weights[x] if x.dtype.kind in "iu" else x @ weights


def scores(params: Params, x: np.ndarray, mask: np.ndarray, caches: list | None = None) -> np.ndarray:
    """Label scores (steps, sequences, labels) of each step, given the whole sequence."""
    mask = mask[:, :, None].astype(np.float32)
    forward, a = _lstm(_project(x, params["in_f"]) + params["bias_f"], params["rec_f"], mask)
    backward, b = _lstm(_project(x[::-1], params["in_b"]) + params["bias_b"], params["rec_b"], mask[::-1])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    if caches is not None:
        caches += [a, b, both]
    return both @ params["out"] + params["out_b"]


def symbol_scores(params: Params, x: np.ndarray) -> np.ndarray:
    """The ``scores`` of sequences of symbol numbers without padding, for reading long texts.

    Nothing is kept for a gradient, so each step works on a few arrays that stay in the processor's cache.
    They hold one row per value, and factors of one half are moved into the weights.
    """
    steps, n = x.shape
    size = params["rec_f"].shape[0]
    half = np.ones((4 * size, 1), np.float32)
    half[: 3 * size] = 0.5  # sigmoid(z) = (tanh(z / 2) + 1) / 2
    found = np.empty((steps, len(params["out_b"]), n), np.float32)
    found[:] = params["out_b"][:, None]
    z, carried, part = np.empty((4 * size, n), np.float32), np.empty((4 * size, n), np.float32), np.empty((size, n), np.float32)
    for side, order, rows in (("f", range(steps), slice(size)), ("b", range(steps - 1, -1, -1), slice(size, None))):
        inputs = np.ascontiguousarray(half * (params[f"in_{side}"] + params[f"bias_{side}"]).T)
        rec = np.ascontiguousarray(half * params[f"rec_{side}"].T) * np.float32(0.5)
        out = np.ascontiguousarray(params["out"][rows].T) * np.float32(0.5)
        state, twice = np.zeros((size, n), np.float32), np.zeros((size, n), np.float32)  # ``twice`` the LSTM's output
        enter, stay, leave, new = (z[k * size : (k + 1) * size] for k in range(4))
        for t in order:
            np.take(inputs, x[t], axis=1, out=z, mode="clip")
            np.matmul(rec, twice, out=carried)
            np.add(z, carried, out=z)
            np.tanh(z, out=z)
            z[: 3 * size] += 1
            state *= stay
            np.multiply(enter, new, out=part)
            state += part
            state *= 0.5
            np.tanh(state, out=part)
            np.multiply(leave, part, out=twice)
            found[t] += out @ twice
    return found.transpose(0, 2, 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _crf_gradient(s: np.ndarray, labels: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood of full-length label sequences: by scores, by transitions."""
    steps, n, k = s.shape
    alpha, beta = np.empty_like(s), np.zeros_like(s)
    alpha[0] = s[0]
    for t in range(1, steps):
        alpha[t] = _log_sum(alpha[t - 1][:, :, None] + trans, 1) + s[t]
    for t in range(steps - 2, -1, -1):
        beta[t] = _log_sum(trans + (s[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    one = np.eye(k, dtype=np.float32)[labels]
    ds = np.exp(alpha + beta - total[:, None]) - one
    pairs = np.exp(alpha[:-1, :, :, None] + trans + (s[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
    return ds, pairs - np.einsum("tni,tnj->ij", one[:-1], one[1:])


def gradient(params: Params, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, crf: bool) -> Params:
    caches: list = []
    s = scores(params, x, mask, caches)
    forward, backward, both = caches
    grads = {k: np.zeros_like(v) for k, v in params.items()}
    if crf:
        ds, grads["trans"] = _crf_gradient(s, labels, params["trans"])
    else:
        e = np.exp(s - s.max(2, keepdims=True))
        ds = e / e.sum(2, keepdims=True) - np.eye(s.shape[2], dtype=np.float32)[labels]
    ds = (ds * mask[:, :, None]).astype(np.float32)
    flat = lambda v: v.reshape(-1, v.shape[-1])
    grads["out"], grads["out_b"] = flat(both).T @ flat(ds), ds.sum((0, 1))
    dboth = ds @ params["out"].T
    size = dboth.shape[2] // 2
    for side, dh, cache, inputs in (("f", dboth[:, :, :size], forward, x), ("b", dboth[::-1, :, size:], backward, x[::-1])):
        dpre, grads[f"rec_{side}"] = _lstm_gradient(dh, cache)
        grads[f"bias_{side}"] = dpre.sum((0, 1))
        if x.dtype.kind in "iu":
            np.add.at(grads[f"in_{side}"], inputs.ravel(), flat(dpre))
        else:
            grads[f"in_{side}"] = flat(inputs).T @ flat(dpre)
    return {k: g / mask.sum() for k, g in grads.items()}


class Adam:
    def __init__(self, params: Params, rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in params.items()}
        self.second = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: Params, share: float = 1.0, rows: dict[str, np.ndarray] | None = None) -> None:
        """One step with ``share`` of the learning rate; long gradients are scaled down to length one.

        ``rows`` tells which rows a gradient is for, if it doesn't cover all of them; the others stay as they are.
        """
        self.step += 1
        length = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g / max(1.0, length)
            at = (rows or {}).get(k, slice(None))
            self.first[k][at] += 0.1 * (g - self.first[k][at])
            self.second[k][at] += 0.01 * (g**2 - self.second[k][at])
            step = self.first[k][at] / (1 - 0.9**self.step) / (np.sqrt(self.second[k][at] / (1 - 0.99**self.step)) + 1e-6)
            self.params[k][at] -= (self.rate * share * step).astype(np.float32)


def _first_label_alone(s: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """For which sequences of ``s`` (steps, labels, sequences) surely no labels but the first are the most likely ones.

    A stretch of other labels can't gain more than its best label at each step and the best transitions do.
    """
    stay, enter, leave = trans[1:, 1:].max() - trans[0, 0], trans[0, 1:].max() - trans[0, 0], trans[1:, 0].max() - trans[0, 0]
    gains = s[:, 1:].max(1) - s[:, 0] + stay
    run = np.full(s.shape[2], max(-enter, 0), np.float32)  # nothing is entered where a sequence begins
    top = np.full_like(run, -np.inf)
    for gain in gains:
        np.maximum(run, 0, out=run)
        run += gain
        np.maximum(top, run, out=top)
    return (top + enter + leave < stay) & (run + enter < stay)


def decode(s: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """The most likely label sequences (steps, sequences) by the Viterbi algorithm."""
    s = s.transpose(0, 2, 1)  # long rows of sequences make each step cheap
    labels = np.zeros((s.shape[0], s.shape[2]), np.int8)
    others = np.flatnonzero(~_first_label_alone(s, trans))
    if len(others):
        labels[:, others] = _viterbi(np.take(s, others, axis=2), trans)
    return labels


def _viterbi(s: np.ndarray, trans: np.ndarray) -> np.ndarray:
    steps, k, n = s.shape
    best, back = s[0], np.zeros(s.shape, np.int8)
    for t in range(1, steps):
        top = best[0] + trans[0][:, None]
        for before in range(1, k):
            option = best[before] + trans[before][:, None]
            np.putmask(back[t], option > top, before)
            np.maximum(top, option, out=top)
        best = top + s[t]
    labels = np.empty((steps, n), np.int8)
    labels[-1] = best.argmax(0)
    for t in range(steps - 1, 0, -1):
        labels[t - 1] = back[t][labels[t], np.arange(n)]
    return labels
