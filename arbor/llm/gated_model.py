"""A small gated recurrent language model in numpy, with a class-factored output.

A token's probability is that of its class times that of the token in its
class. Frequent words form classes of equal size, in which the state decides;
all other words share one last class, which only counts as a whole here.
Many texts run side by side in lanes. A lane's state is carried from window
to window until its text ends, so no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heapreplace

import numpy as np

#: Size of the state, words per class, and classes of frequent words.
STATE = 16
CLASS_WORDS = 32
CLASSES = 32
FREQUENT = CLASS_WORDS * CLASSES
#: Texts scored side by side, fewer while learning, and steps in a window; gradients stop at a window's start.
LANES = 384
LEARNING_LANES = 256
WINDOW = 32
RATE = 0.3


def initial(chances: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Parameters that start from the plain frequencies of the ``FREQUENT`` words and the rest."""
    rng = np.random.default_rng(seed)
    logs = np.log(np.maximum(chances, 1e-9))
    by_class = np.append(chances[:-1].reshape(CLASSES, -1).sum(1), chances[-1])
    start = {
        "input": rng.normal(0, 0.3, (FREQUENT + 1, 3 * STATE)).T,
        "state": rng.normal(0, 0.3, (STATE, 3 * STATE)).T,
        "class": rng.normal(0, 0.05, (STATE, CLASSES + 1)).T,
        "class_bias": np.log(np.maximum(by_class, 1e-9)),
        "word": rng.normal(0, 0.05, (CLASSES, STATE, CLASS_WORDS)).transpose(0, 2, 1),
        "word_bias": logs[:-1].reshape(CLASSES, CLASS_WORDS),
    }
    return {name: np.ascontiguousarray(value, np.float32) for name, value in start.items()}


def lanes(texts: list[np.ndarray], most: int = LANES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of tokens, their text's number (-1: none) and whether a text starts there.

    The fullest lanes come first. Lanes that have ended are left out, so that
    one very long text costs no more than its own words.
    """
    filled = [(0, lane) for lane in range(min(most, len(texts)))]
    heapify(filled)
    dealt: list[list[int]] = [[] for _ in filled]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        used, lane = filled[0]
        heapreplace(filled, (used + len(texts[i]), lane))
        dealt[lane].append(i)
    if not texts:
        return
    filled.sort(reverse=True)
    order = np.array([i for _, lane in filled for i in dealt[lane]])
    lengths = np.array([len(texts[i]) for i in order])
    tokens, owner = np.concatenate([texts[i] for i in order]), np.repeat(order, lengths)
    starts = np.zeros(len(tokens), bool)
    starts[np.cumsum(lengths) - lengths] = True
    used = np.array([size for size, _ in filled])
    ends = np.cumsum(used)
    for k in range(0, used[0], WINDOW):
        left = np.count_nonzero(used > k)
        at = (ends - used)[:left] + np.arange(k, k + WINDOW)[:, None]
        there = at < ends[:left]
        at = np.where(there, at, 0)
        yield np.where(there, tokens[at], FREQUENT).astype(np.int32), np.where(there, owner[at], -1), there & starts[at]


def _softmax(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn every column of ``x`` into chances; also the log of the one at ``target``."""
    x -= x.max(0)
    own = x[target, np.arange(x.shape[1])]
    np.exp(x, out=x)
    total = x.sum(0)
    x /= total
    return x, own - np.log(total)


class Reader:
    """Reads windows in turn; keeps the lanes' states, the last tokens and the squared gradients.

    Tokens lie along the last axis of all arrays, so that numpy works on long rows.
    """

    def __init__(self, parameters: dict[str, np.ndarray]) -> None:
        self.p = {name: value.copy() for name, value in parameters.items()}
        self.squares = {name: np.full_like(value, 1e-3) for name, value in parameters.items()}
        self.forget()

    def forget(self) -> None:
        self.h = self.last = None

    def _run(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """States around each step, the tokens read there, and what the backward pass needs."""
        p, (steps, lanes_) = self.p, tokens.shape
        if self.h is None:
            self.h = np.zeros((STATE, lanes_), p["state"].dtype)
            self.last = np.full(lanes_, FREQUENT, np.int32)
        self.h, self.last = self.h[:, :lanes_], self.last[:lanes_]
        before = np.concatenate([self.last[None], tokens[:-1]]).ravel()
        inputs = np.take(p["input"], before, axis=1).reshape(-1, steps, lanes_)
        states, trace = np.empty((STATE, steps + 1, lanes_), inputs.dtype), []
        states[:, 0] = h = self.h
        for t, fresh in enumerate((~starts).astype(np.float32)):
            x, u = inputs[:, t], p["state"] @ h
            gates = x[: 2 * STATE] + u[: 2 * STATE]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:STATE], gates[STATE:]
            new = np.tanh(x[2 * STATE :] + r * u[2 * STATE :])
            trace.append((u[2 * STATE :], z, r, new, fresh))
            h = (new + z * (h - new)) * fresh
            states[:, t + 1] = h
        self.h, self.last = h, tokens[-1]
        return states, before, trace

    def read(self, tokens: np.ndarray, owner: np.ndarray, starts: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural log probability of every token given all before it in its text; 0 where no text is."""
        states, before, trace = self._run(tokens, starts)
        # The tokens that are there, class by class.
        there = np.flatnonzero(owner >= 0)
        group = (tokens.ravel()[there] // CLASS_WORDS).astype(np.int16)
        order = np.argsort(group, kind="stable")
        there, group = there[order], group[order]
        token = tokens.ravel()[there]
        p, flat = self.p, np.take(states[:, 1:].reshape(STATE, -1), there, axis=1)
        bounds = np.searchsorted(group, np.arange(CLASSES + 1))
        spans = [(k, slice(bounds[k], bounds[k + 1])) for k in range(CLASSES) if bounds[k] < bounds[k + 1]]
        inside = bounds[-1]

        chance, log = _softmax(p["class"] @ flat + p["class_bias"][:, None], group)
        within = np.empty((CLASS_WORDS, inside), flat.dtype)
        for k, own in spans:
            within[:, own] = p["word"][k] @ flat[:, own] + p["word_bias"][k][:, None]
        member = token[:inside] % CLASS_WORDS
        within, log_within = _softmax(within, member)
        log[:inside] += log_within
        if learn and len(there):
            for chances, target in ((chance, group), (within, member)):
                chances[target, np.arange(chances.shape[1])] -= 1
                chances /= len(there)
            grads = {"class": chance @ flat.T, "class_bias": chance.sum(1)}
            grads |= {name: np.zeros_like(p[name]) for name in ("word", "word_bias", "input")}
            back = p["class"].T @ chance
            for k, own in spans:
                grads["word"][k], grads["word_bias"][k] = within[:, own] @ flat[:, own].T, within[:, own].sum(1)
                back[:, own] += p["word"][k].T @ within[:, own]
            everywhere = np.zeros((STATE, tokens.size), flat.dtype)
            everywhere[:, there] = back
            self._learn(states, before, trace, everywhere.reshape(STATE, *tokens.shape), grads)
        found = np.zeros(tokens.size)
        found[there] = log
        return found.reshape(tokens.shape)

    def _learn(self, states: np.ndarray, before: np.ndarray, trace: list[tuple], back: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        """Back-propagate through the window's steps and take one scaled gradient step."""
        carried = np.zeros_like(back[:, 0])
        through = np.empty((3 * STATE, *back.shape[1:]), back.dtype)
        changes = np.empty_like(through)
        for t in range(len(trace) - 1, -1, -1):
            u, z, r, new, fresh = trace[t]
            dh = (back[:, t] + carried) * fresh
            dn = dh * (1 - z) * (1 - new * new)
            change = changes[:, t]
            change[:STATE] = dh * (states[:, t] - new) * z * (1 - z)
            change[STATE : 2 * STATE] = dn * u * r * (1 - r)
            change[2 * STATE :] = dn
            through[: 2 * STATE, t], through[2 * STATE :, t] = change[: 2 * STATE], dn * r
            carried = dh * z + self.p["state"].T @ through[:, t]
        grads["state"] = through.reshape(3 * STATE, -1) @ states[:, :-1].reshape(STATE, -1).T
        order = np.argsort(before.astype(np.int16), kind="stable")
        words = before[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        ordered = np.take(changes.reshape(3 * STATE, -1), order, axis=1)
        grads["input"][:, words[first]] = np.add.reduceat(ordered, first, axis=1)
        for name, gradient in grads.items():
            self.squares[name] += gradient * gradient
            self.p[name] -= RATE * gradient / np.sqrt(self.squares[name])
