"""NumPy arithmetic of the attrition network, applied to Arrow batches on executors.

The network is in -> 64 -> 32 -> 16 -> 1 with ReLU on the hidden layers,
dropout 0.2 after the first two in training only, and a sigmoid output. Each
layer computes x @ W.T + b with W of shape (out, in). Parameters travel as one
flat vector in the fixed order of ``layout``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

HIDDEN_UNITS = (64, 32, 16)
LAYER_NAMES = ("layer1", "layer2", "layer3", "output")
DROPOUT = 0.2
LOG_FLOOR = -100.0
# Rows whose activations are computed at once.
BLOCK_ROWS = 1024
# Units whose dropout is drawn at once.
MASK_UNITS = 32


@dataclass(frozen=True)
class Tensor:
    name: str
    shape: tuple[int, ...]
    offset: int

    @property
    def size(self) -> int:
        return math.prod(self.shape)


def layout(input_size: int, hidden: tuple[int, ...] = HIDDEN_UNITS) -> list[Tensor]:
    """Tensors in flat order: each layer's weight (out x in) then its bias."""
    sizes = [input_size, *hidden, 1]
    out, offset = [], 0
    for name, n_in, n_out in zip(LAYER_NAMES, sizes[:-1], sizes[1:]):
        for suffix, shape in (("weight", (n_out, n_in)), ("bias", (n_out,))):
            t = Tensor(f"{name}.{suffix}", shape, offset)
            out.append(t)
            offset += t.size
    return out


def n_params(input_size: int) -> int:
    return sum(t.size for t in layout(input_size))


def unflatten(flat: np.ndarray, input_size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """[(W, b)] per layer as views of the flat vector."""
    tensors = layout(input_size)
    layers = []
    for i in range(0, len(tensors), 2):
        w, b = tensors[i], tensors[i + 1]
        layers.append(
            (
                flat[w.offset : w.offset + w.size].reshape(w.shape),
                flat[b.offset : b.offset + b.size],
            )
        )
    return layers


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def predict(x: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Probabilities for the rows of x, dropout off."""
    h = x
    layers = unflatten(flat, x.shape[1])
    for w, b in layers[:-1]:
        h = np.maximum(h @ w.T + b, 0.0)
    w, b = layers[-1]
    return sigmoid(h @ w.T + b)[:, 0]


def row_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Binary cross-entropy of each row, each log floored at -100."""
    with np.errstate(divide="ignore"):
        lp = np.maximum(np.log(p), LOG_FLOOR)
        lq = np.maximum(np.log1p(-p), LOG_FLOOR)
    return -(y * lp + (1.0 - y) * lq)


# --- dropout masks ---------------------------------------------------------

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser, element-wise on uint64 (wrapping arithmetic)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


class Workspace:
    """Arrays that are used again for every block of rows.

    New arrays of this size come from the operating system and go back to it each time,
    which takes longer than the arithmetic when all cores of a machine do it.
    """

    def __init__(self) -> None:
        self._held: dict[str, np.ndarray] = {}

    def array(self, name: str, rows: int, columns: int, kind: type = np.float64) -> np.ndarray:
        held = self._held.get(name)
        if held is None or held.size < rows * columns:
            held = self._held[name] = np.empty(rows * columns, kind)
        return held[: rows * columns].reshape(rows, columns)


class Dropout:
    """Keep-masks of the first two hidden layers that depend only on seed, step, row, layer and unit."""

    def __init__(self, seed: int, step: int, rate: float = DROPOUT) -> None:
        with np.errstate(over="ignore"):
            base = _mix(np.array([seed & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64) + _GOLDEN)
            self.base = _mix(base ^ np.uint64(step & 0xFFFFFFFFFFFFFFFF))
            units = [np.uint64(layer << 32) | np.arange(HIDDEN_UNITS[layer], dtype=np.uint64) for layer in range(2)]
            salt = _mix(np.concatenate(units) + _GOLDEN)
        self.salt = (salt ^ (salt >> np.uint64(30)))[:, None]
        # The upper 53 bits of a hash are a fraction of 2^53, compared with the rate.
        self.least = np.uint64(int(np.ceil(rate * 2.0**53)) << 11)

    def keep(self, row_keys: np.ndarray, work: Workspace) -> np.ndarray:
        """The masks (units x rows), those of the second layer below those of the first."""
        keep = work.array("keep", len(self.salt), len(row_keys), np.bool_)
        # ``_mix`` of every pair of unit and row; its first shift is taken before the pairs are formed.
        rows = _mix(self.base ^ row_keys.astype(np.int64).view(np.uint64))
        rows ^= rows >> np.uint64(30)
        for at in range(0, len(self.salt), MASK_UNITS):
            salt = self.salt[at : at + MASK_UNITS]
            h, shifted = (work.array(name, len(salt), len(rows), np.uint64) for name in ("hash", "shifted"))
            np.bitwise_xor(salt, rows, out=h)
            h *= _M1
            h ^= np.right_shift(h, np.uint64(27), out=shifted)
            h *= _M2
            h ^= np.right_shift(h, np.uint64(31), out=shifted)
            np.greater_equal(h, self.least, out=keep[at : at + MASK_UNITS])
        return keep


class GradientSums:
    """Row count, loss sum and gradient sums of one model, added up over blocks of rows.

    Units that dropout keeps are scaled by 1 / (1 - rate). The output pre-activation
    gradient is p - y per row; ReLU's derivative is 0 at 0.

    Activations are held as units x rows with a last row of ones, so that one product
    covers weights and bias. The scale of kept units is part of the next layer's weights.
    """

    def __init__(self, flat: np.ndarray, input_size: int, rate: float = 0.0) -> None:
        self.rows, self.loss = 0, 0.0
        layers = unflatten(flat, input_size)
        self.scales = [1.0 / (1.0 - rate) if 0 < i <= 2 else 1.0 for i in range(len(layers))]
        self.layers = [np.column_stack([w * scale, b]) for scale, (w, b) in zip(self.scales, layers)]
        self.grads = [np.zeros_like(layer) for layer in self.layers]

    def add(self, x: np.ndarray, y: np.ndarray, keep: np.ndarray | None, work: Workspace) -> None:
        """Add the rows of x; ``keep`` is the result of ``Dropout.keep`` for them."""
        n, drawn = len(x), 0
        acts, passed = [work.array("inputs", x.shape[1] + 1, n)], []
        acts[0][:-1], acts[0][-1] = x.T, 1.0
        for i, layer in enumerate(self.layers[:-1]):
            h = work.array(f"units{i}", len(layer) + 1, n)
            z, h[-1] = h[:-1], 1.0
            np.matmul(layer, acts[i], out=z)
            on = np.greater(z, 0.0, out=work.array("on", len(layer), n, np.bool_))
            if keep is not None and drawn < len(keep):
                on &= keep[drawn : drawn + len(layer)]
                drawn += len(layer)
            # 1 for a unit neither cut by ReLU nor dropped, else 0.
            passed.append(work.array(f"passed{i}", len(layer), n))
            passed[i][:] = on
            z *= passed[i]
            acts.append(h)
        p = sigmoid((self.layers[-1] @ acts[-1])[0])
        self.rows += n
        self.loss += float(row_loss(p, y).sum())
        back = (p - y)[None, :]
        for i in range(len(self.layers) - 1, -1, -1):
            self.grads[i] += back @ acts[i].T
            if i > 0:
                # The activations of this layer are not needed any more.
                back = np.matmul(self.layers[i][:, :-1].T, back, out=acts[i][:-1])
                back *= passed[i - 1]

    def sums(self) -> np.ndarray:
        """Row count, loss sum and the gradient sums in the order of ``layout``."""
        parts = [[(grad[:, :-1] * scale).ravel(), grad[:, -1]] for scale, grad in zip(self.scales, self.grads)]
        return np.concatenate([[self.rows, self.loss], *(part for pair in parts for part in pair)])


def batch_sums(
    x: np.ndarray, y: np.ndarray, row_keys: np.ndarray, chosen: np.ndarray, params: np.ndarray,
    steps: list[int], seed: int, rate: float, work: Workspace | None = None,
) -> np.ndarray:
    """Row count, loss sum and gradient sums of several models, a row for each.

    ``x`` is rows x models x inputs and ``chosen`` (models x rows) tells which rows each model
    takes. So many rows are taken at once that their activations fit the processor's cache.
    Models at the same step share their dropout masks.
    """
    work = work or Workspace()
    models = [GradientSums(flat, x.shape[2], rate) for flat in params]
    dropouts = {step: Dropout(seed, step, rate) for step in steps} if rate > 0 else {}
    taken = np.flatnonzero(chosen.any(axis=0))
    for at in range(0, len(taken), BLOCK_ROWS):
        rows = taken[at : at + BLOCK_ROWS]
        for step in dict.fromkeys(steps):
            keep = dropouts[step].keep(row_keys[rows], work) if rate > 0 else None
            for i in (i for i, own in enumerate(steps) if own == step):
                places = np.flatnonzero(chosen[i, rows])
                if len(places):
                    own = rows[places]
                    kept = keep if keep is None or len(own) == len(rows) else keep.take(places, axis=1)
                    models[i].add(x[own, i], y[own], kept, work)
    return np.stack([model.sums() for model in models])


def init_params(input_size: int, seed: int) -> np.ndarray:
    """Uniform in +-1/sqrt(inputs) per layer, from a seeded generator."""
    rng = np.random.default_rng(seed)
    parts = []
    for t in layout(input_size):
        fan_in = t.shape[1] if len(t.shape) == 2 else None
        if fan_in is None:
            fan_in = prev_in
        else:
            prev_in = fan_in
        bound = 1.0 / np.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=t.size))
    return np.concatenate(parts)


@dataclass
class Adam:
    """Adam state: step count and first and second moments."""

    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8

    def update(self, params, grad, m, v, t):
        """One step from moments at step t-1; returns (params, m, v)."""
        m = self.beta1 * m + (1.0 - self.beta1) * grad
        v = self.beta2 * v + (1.0 - self.beta2) * grad * grad
        m_hat = m / (1.0 - self.beta1**t)
        v_hat = v / (1.0 - self.beta2**t)
        return params - self.lr * m_hat / (np.sqrt(v_hat) + self.eps), m, v
