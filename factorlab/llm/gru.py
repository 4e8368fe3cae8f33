"""A small gated recurrent language model in numpy, with a class-factored softmax.

Word 0 stands for all words outside the vocabulary. Words 1 and up are ordered by
frequency and cut into classes of ``PER_CLASS``; a word's probability is that of
its class times that of the word within the class.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator

import numpy as np

HIDDEN, PER_CLASS = 16, 64
WINDOW, STREAMS, STEPS, RATE = 16, 64, 500, 0.01
WIDE = 512  # most streams of a pass over many texts
LEAST_STEPS = 1_000  # steps of a pass over a small corpus; it takes fewer streams for them


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _log_at(x: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One place of each row's log softmax; changes ``x``."""
    x -= x.max(-1, keepdims=True)
    found = x[np.arange(len(x)), place]
    return found - np.log(np.exp(x, out=x).sum(-1))


class Descent:
    """Changes weights in place along gradients, with running means of these and of their squares."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w, self.steps = weights, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grad: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
        rate *= np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in grad.items():
            g *= min(1.0, 5 / (norm + 1e-9))
            self.first[k] = 0.9 * self.first[k] + 0.1 * g
            self.second[k] = 0.99 * self.second[k] + 0.01 * g * g
            self.w[k] -= (rate * self.first[k] / (np.sqrt(self.second[k]) + 1e-7)).astype(np.float32)


def runs_of(texts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The words of all arrays end to end, in runs of ``size``; the last may be shorter."""
    held, n = [], 0
    for words in texts:
        held.append(words)
        n += len(words)
        if n >= size:
            flat = np.concatenate(held)
            yield from (flat[i:i + size] for i in range(0, n - size + 1, size))
            held, n = [flat[n - n % size:]], n % size
    if n:
        yield np.concatenate(held)


class LanguageModel:
    """Weights by name in ``w``; ``end`` is the word that ends (and precedes) every text."""

    def __init__(self, words: int, end: int, seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.end, self.classes = end, 1 + -(-words // PER_CLASS)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.w = {"embed": draw(words + 1, h), "input": draw(h, 3 * h), "state": draw(h, 3 * h),
                  "gate_bias": np.zeros(3 * h, np.float32), "class": draw(h, self.classes),
                  "class_bias": np.zeros(self.classes, np.float32), "word": draw(self.classes, h, PER_CLASS),
                  "word_bias": np.zeros((self.classes, PER_CLASS), np.float32)}
        spare = (self.classes - 1) * PER_CLASS - words
        if spare:
            self.w["word_bias"][-1, PER_CLASS - spare:] = -1e9  # places without a word

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading a word, and what the backward pass needs."""
        w, h = self.w, HIDDEN
        x = w["embed"][word] @ w["input"] + w["gate_bias"]
        s = state @ w["state"]
        gates = _sigmoid(x[:, :2 * h] + s[:, :2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h:] + reset * s[:, 2 * h:])
        return keep * state + (1 - keep) * new, (word, state, s[:, 2 * h:], keep, reset, new)

    def log_prob(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log probability of each next word."""
        group, place = (words + PER_CLASS - 1) // PER_CLASS, (words - 1) % PER_CLASS
        out = _log_at(states @ self.w["class"] + self.w["class_bias"], group)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        for c in range(1, self.classes):
            own = order[cuts[c]:cuts[c + 1]]
            if len(own):
                out[own] += _log_at(states[own] @ self.w["word"][c] + self.w["word_bias"][c], place[own])
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each whole text, given as word numbers that end with ``end``.

        Texts advance side by side, window by window. Each keeps its state from
        one window to the next, so a text of any length is read to its end.
        """
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        flat, begins = np.concatenate(texts) if texts else np.zeros(0, np.int64), np.cumsum(length) - length
        begins, left = begins[order], length[order]
        out, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        last = np.full(len(texts), self.end)
        for start in range(0, int(left.max(initial=0)), WINDOW):
            states, words, owners = [], [], []
            for t in range(start, start + WINDOW):
                n = int(np.searchsorted(-left, -t, "left"))  # texts longer than t come first
                if not n:
                    break
                state[:n], _ = self.step(last[:n], state[:n])
                last[:n] = flat[begins[:n] + t]
                states.append(state[:n].copy())
                words.append(last[:n].copy())
                owners.append(np.arange(n))
            logs = self.log_prob(np.concatenate(states), np.concatenate(words))
            out += np.bincount(np.concatenate(owners), logs, len(out))
        result = np.empty(len(out))
        result[order] = out
        return result

    def fit(self, texts: list[np.ndarray]) -> None:
        """Truncated backpropagation through time over the texts end to end, in parallel streams."""
        flat = np.concatenate(texts) if texts else np.zeros(0, np.int64)
        span = len(flat) // STREAMS
        if span < WINDOW + 1:
            return
        flat = flat[:span * STREAMS].reshape(STREAMS, span).T
        descent = Descent(self.w)
        state, at = np.zeros((STREAMS, HIDDEN), np.float32), 0
        for i in range(1, STEPS + 1):
            if at + WINDOW + 1 > span:
                state, at = np.zeros_like(state), 0
            grad, state = self.gradient(flat[at:at + WINDOW + 1], state)
            at += WINDOW
            descent.step(grad, RATE * (1 - i / (STEPS + 1)))

    def weights(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    def with_weights(self, flat: np.ndarray) -> LanguageModel:
        """A model of the same words with other weights."""
        out = copy.copy(self)
        cuts = np.cumsum([v.size for v in self.w.values()])[:-1]
        out.w = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.w.items(), np.split(flat, cuts))}
        return out

    def learn(self, texts: Iterable[np.ndarray], rate: float, corpus: int) -> int:
        """Train once over all words of whole texts end to end; returns their number.

        ``corpus`` is the number of words in all tasks, from which the number of words
        in a step follows. How the texts are cut into arrays makes no difference.
        """
        descent, seen = Descent(self.w), 0
        most = min(WIDE, max(16, corpus // (LEAST_STEPS * WINDOW)))
        for flat in runs_of(texts, most * WINDOW * 16):
            seen += len(flat)
            streams = min(most, -(-len(flat) // WINDOW))
            span = -(-len(flat) // streams)
            # The last streams are filled up with the first words. Each stream goes on from the end of the one before.
            words = np.resize(flat, (streams, span)).T
            words = np.concatenate([np.roll(words[-1:], 1), words])
            words[0, 0] = self.end
            state = np.zeros((streams, HIDDEN), np.float32)
            for at in range(0, span, WINDOW):
                grad, state = self.gradient(words[at:at + WINDOW + 1], state)
                descent.step(grad, rate)
        return seen

    def gradient(self, words: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradient of the mean loss over one window (rows: time, columns: streams), and the last state."""
        w, h = self.w, HIDDEN
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        kept, states = [], []
        for row in words[:-1]:
            state, memory = self.step(row, state)
            kept.append(memory)
            states.append(state)
        out, target = np.concatenate(states), words[1:].ravel()
        n, every = len(target), np.arange(len(target))
        group, place = (target + PER_CLASS - 1) // PER_CLASS, (target - 1) % PER_CLASS
        error = np.exp(_log_softmax(out @ w["class"] + w["class_bias"]))
        error[every, group] -= 1
        error /= n
        grad["class"], grad["class_bias"] = out.T @ error, error.sum(0)
        back = error @ w["class"].T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        for c in range(1, self.classes):
            own = order[cuts[c]:cuts[c + 1]]
            if not len(own):
                continue
            read = out[own]
            inner = np.exp(_log_softmax(read @ w["word"][c] + w["word_bias"][c]))
            inner[every[:len(own)], place[own]] -= 1
            inner /= n
            grad["word"][c], grad["word_bias"][c] = read.T @ inner, inner.sum(0)
            back[own] += inner @ w["word"][c].T
        back = back.reshape(len(states), -1, h)
        later, read = np.zeros_like(state), []
        for (word, before, s, keep, reset, new), now in zip(reversed(kept), back[::-1]):
            d = now + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (before - new) * keep * (1 - keep)
            d_reset = d_new * s * reset * (1 - reset)
            d_x = np.concatenate([d_keep, d_reset, d_new], 1)
            d_s = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            grad["input"] += w["embed"][word].T @ d_x
            grad["state"] += before.T @ d_s
            grad["gate_bias"] += d_x.sum(0)
            read.append((word, d_x))
            later = d * keep + d_s @ w["state"].T
        word, d_x = (np.concatenate(x) for x in zip(*read))
        order = np.argsort(word, kind="stable")
        own, begins = np.unique(word[order], return_index=True)
        grad["embed"][own] = np.add.reduceat(d_x[order], begins) @ w["input"].T
        return grad, state
