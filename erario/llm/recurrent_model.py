"""A small gated recurrent language model in numpy.

The output softmax is factored: a word's probability is that of its class times
that of the word within the class, so a token costs ``CLASSES + WORDS`` scores
instead of their product. Training uses truncated backpropagation: gradients stop
at the edge of a window, while the state runs on into the next one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

CLASSES = 64
WORDS = 64  # per class
VOCABULARY = CLASSES * WORDS
HIDDEN = 16
WINDOW = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


# States lie between -1 and 1, so scores stay small enough for plain sums of exponentials.
# A product with ones sums rows faster than ``sum``.


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log softmax of each row at its ``chosen`` column; ``x`` is used up."""
    own = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    return own - np.log(x @ np.ones(x.shape[1], x.dtype))


def _softmax(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def _on_lanes(texts: list[np.ndarray], lanes: int) -> list[list[int]]:
    """The places of the texts, dealt to lanes of about equal length."""
    queue = [(0, lane) for lane in range(lanes)]
    rows: list[list[int]] = [[] for _ in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = heapq.heappop(queue)
        rows[lane].append(i)
        heapq.heappush(queue, (length + len(texts[i]), lane))
    return rows


class RecurrentModel:
    """Weights by name: ``x`` input rows of the three gates, ``u`` state to gates,
    ``c``/``cb`` class scores, ``w``/``wb`` word scores within each class."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def start(cls, counts: np.ndarray) -> "RecurrentModel":
        """Untrained weights that give every word its share of ``counts``."""
        draw = np.random.default_rng(7)
        full = np.full(VOCABULARY, 1e-6)
        full[: len(counts)] += counts
        by_class = full.reshape(CLASSES, WORDS)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        return cls({
            "x": small(VOCABULARY, 3 * HIDDEN), "u": small(HIDDEN, 3 * HIDDEN), "c": small(HIDDEN, CLASSES) * 0, "w": small(CLASSES, HIDDEN, WORDS) * 0,
            "cb": np.log(by_class.sum(1) / full.sum()).astype(np.float32),
            "wb": np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32),
        })

    def step(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        gates, passed = self.weights["x"][tokens], state @ self.weights["u"]
        both = _sigmoid(gates[:, : 2 * HIDDEN] + passed[:, : 2 * HIDDEN])
        reset, keep = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(gates[:, 2 * HIDDEN:] + reset * passed[:, 2 * HIDDEN:])
        return new + keep * (state - new), reset, keep, new, passed[:, 2 * HIDDEN:]

    def log_likelihoods(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log probability of each token after its state."""
        w = self.weights
        classes = tokens // WORDS
        out = _log_share(states @ w["c"] + w["cb"], classes)
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(edges)):
            rows = order[edges[k]:edges[k + 1]]
            out[rows] += _log_share(states[rows] @ w["w"][k] + w["wb"][k], tokens[rows] % WORDS)
        return out

    def score_texts(self, texts: list[np.ndarray], lanes: int = 256) -> np.ndarray:
        """Log-likelihood of each whole text. Texts are laid end to end on parallel
        lanes; the state runs through all windows of a text and restarts with the next."""
        out = np.zeros(len(texts))
        lanes = max(1, min(lanes, len(texts)))
        rows = _on_lanes(texts, lanes)
        sizes = np.array([sum(len(texts[i]) for i in row) for row in rows])
        rows = [rows[lane] for lane in np.argsort(-sizes, kind="stable")]
        sizes = -np.sort(-sizes)
        tokens = np.zeros((int(sizes.max(initial=0)), lanes), np.int32)
        owner, fresh = np.zeros(tokens.shape, np.int32), np.ones(tokens.shape, np.float32)
        for lane, row in enumerate(rows):
            at = 0
            for i in row:
                n = len(texts[i])
                tokens[at:at + n, lane], owner[at:at + n, lane] = texts[i], i
                fresh[at:at + 1, lane] = 0
                at += n
        state = np.zeros((lanes, HIDDEN), np.float32)
        longer = np.searchsorted(-sizes, -np.arange(len(tokens)), side="left").tolist()  # lanes that reach each place
        for begin in range(0, len(tokens), 4 * WINDOW):
            seen, wanted, whose = [], [], []
            for t in range(begin, min(begin + 4 * WINDOW, len(tokens))):
                n = longer[t]
                state = state[:n] * fresh[t, :n, None]
                seen.append(state)
                wanted.append(tokens[t, :n])
                whose.append(owner[t, :n])
                state = self.step(state, tokens[t, :n])[0]
            likely = self.log_likelihoods(np.concatenate(seen), np.concatenate(wanted))
            out += np.bincount(np.concatenate(whose), likely, len(texts))
        return out

    def gradients(self, state: np.ndarray, tokens: np.ndarray, goes_on: np.ndarray | None = None,
                  sizes: np.ndarray | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """One window (time by lane): the state after it, and mean gradients of the loss.
        The state restarts where ``goes_on`` is 0; only the first ``sizes`` tokens of a lane count."""
        w, steps, lanes = self.weights, *tokens.shape
        states, kept = [], []
        for t in range(steps):
            if goes_on is not None:
                state = state * goes_on[t, :, None]
            states.append(state)
            after, *parts = self.step(state, tokens[t])
            kept.append(parts)
            state = after
        flat, every_state = tokens.reshape(-1), np.concatenate(states)
        d_seen = np.zeros_like(every_state)
        real = np.arange(len(flat)) if sizes is None else np.flatnonzero(np.arange(steps)[:, None] < sizes)
        n = len(real)
        # Sorted by word, the tokens of a class stand together.
        real = real[np.argsort(flat[real].astype(np.int16), kind="stable")]
        ranked, seen = flat[real], every_state[real]
        classes = ranked // WORDS
        every, ones = np.arange(n), np.ones(n, seen.dtype)
        d_class = _softmax(seen @ w["c"] + w["cb"])
        d_class[every, classes] -= 1
        g = {"c": seen.T @ d_class / n, "cb": ones @ d_class / n, "w": np.zeros_like(w["w"]), "wb": np.zeros_like(w["wb"]), "x": np.zeros_like(w["x"])}
        d_own = d_class @ w["c"].T
        edges = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        within = ranked % WORDS
        for k in range(CLASSES):
            own = slice(edges[k], edges[k + 1])
            size = own.stop - own.start
            if size:
                d_word = seen[own] @ w["w"][k]
                d_word += w["wb"][k]
                d_word = _softmax(d_word)
                d_word[every[:size], within[own]] -= 1
                g["w"][k] = seen[own].T @ d_word
                g["wb"][k] = ones[:size] @ d_word
                d_own[own] += d_word @ w["w"][k].T
        g["w"] /= n
        g["wb"] /= n
        d_seen[real] = d_own
        d_seen = d_seen.reshape(steps, lanes, HIDDEN)
        d_gates = np.zeros((steps, lanes, 3 * HIDDEN), seen.dtype)
        d_passed = np.zeros_like(d_gates)
        carried = np.zeros((lanes, HIDDEN), seen.dtype)
        for t in reversed(range(steps)):
            reset, keep, new, passed = kept[t]
            d_new = carried * (1 - keep) * (1 - new * new)
            d_gates[t, :, :HIDDEN] = d_passed[t, :, :HIDDEN] = d_new * passed * reset * (1 - reset)
            d_gates[t, :, HIDDEN:2 * HIDDEN] = d_passed[t, :, HIDDEN:2 * HIDDEN] = carried * (states[t] - new) * keep * (1 - keep)
            d_gates[t, :, 2 * HIDDEN:], d_passed[t, :, 2 * HIDDEN:] = d_new, d_new * reset
            carried = carried * keep + d_passed[t] @ w["u"].T + d_seen[t]
            if goes_on is not None:
                carried *= goes_on[t, :, None]
        g["u"] = every_state.T @ d_passed.reshape(-1, 3 * HIDDEN) / n
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        g["x"][ranked[first]] = np.add.reduceat(d_gates.reshape(-1, 3 * HIDDEN)[real], first) / n
        return state, g

    def train(self, parts: Iterable[list[np.ndarray]], least_steps: int = 40, lanes: int = 256, rate: float = 0.02) -> int:
        """Adam over every token of whole texts, window by window; gives their number.

        Texts lie end to end on parallel lanes. The state runs through all windows
        of a text and restarts with the next. Where long texts outlast the other
        lanes, a step waits until half a window's usual tokens have been seen.
        """
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        draw, step, trained = np.random.default_rng(7), 0, 0

        def move(found: dict[str, np.ndarray], width: int) -> None:
            # Gradients of more than 128 lanes are steadier and bear longer steps.
            size = rate * max(1.0, width / 128) ** 0.5 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in found.items():
                # Of the input rows only those of words that were seen change.
                rows = np.flatnonzero(g[:, 0]) if k == "x" else slice(None)
                g = g[rows]
                m, q = mean[k][rows], square[k][rows]
                m += 0.1 * (g - m)
                g *= g
                q += 0.01 * (g - q)
                mean[k][rows], square[k][rows] = m, q
                m = m * size
                m /= np.sqrt(q) + 1e-6
                self.weights[k][rows] -= m

        for texts in parts:
            # Few texts lie on few lanes, so that they too give enough steps.
            wide = max(16, sum(map(len, texts)) // (WINDOW * least_steps))
            rows = [draw.permutation(row) for row in _on_lanes(texts, min(lanes, wide, len(texts)))]
            rows.sort(key=lambda row: -sum(len(texts[i]) for i in row))
            sizes = np.array([sum(len(texts[i]) for i in row) for row in rows])
            order = np.concatenate(rows)
            tokens = np.concatenate([texts[i] for i in order])
            goes_on = np.ones(len(tokens), np.float32)
            goes_on[np.cumsum([0, *(len(texts[i]) for i in order[:-1])])] = 0
            starts, least = np.cumsum(sizes) - sizes, min(len(tokens), len(rows) * WINDOW) // 2
            trained += len(tokens)
            while True:
                state, waiting, seen = np.zeros((len(rows), HIDDEN), np.float32), {}, 0
                for begin in range(0, int(sizes[0]), WINDOW):
                    left = np.minimum(sizes[sizes > begin] - begin, WINDOW)
                    at = np.minimum(starts[: len(left)] + begin + np.arange(left.max())[:, None], len(tokens) - 1)
                    state, found = self.gradients(state[: len(left)], tokens[at], goes_on[at], left)
                    n = int(left.sum())
                    if seen or n <= least:
                        waiting = {k: waiting.get(k, 0) + g * n for k, g in found.items()}
                        found = {k: g / (seen + n) for k, g in waiting.items()}
                    seen += n
                    if seen > least or begin + WINDOW >= sizes[0]:
                        step += 1
                        move(found, len(rows))
                        waiting, seen = {}, 0
                if step >= least_steps:
                    break
        return trained
