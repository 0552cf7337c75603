"""A gated recurrent network over word numbers, in numpy.

The output softmax is factored: first the word's class, then the word within
its class. Word numbers run from 0 to ``CLASSES * MEMBERS - 1``; number
``END`` ends a text and number ``RARE`` stands for all words without one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

CLASSES = 64
MEMBERS = 64
HIDDEN = 16
END, RARE = 0, 1

# Tokens whose output probabilities are computed at once.
_OUTPUTS = 8_192


class Network(NamedTuple):
    """Input and recurrent weights of both gates and the candidate, and output weights."""

    inputs: np.ndarray  # (words, 3 * HIDDEN)
    recurrent: np.ndarray  # (HIDDEN, 3 * HIDDEN)
    classes: np.ndarray  # (HIDDEN + 1, CLASSES), the last row is added as it is
    members: np.ndarray  # (CLASSES, HIDDEN + 1, MEMBERS)


def new_network(counts: np.ndarray) -> Network:
    """Small random weights, and outputs that start from the words' frequencies."""
    draw = np.random.default_rng(3)
    share = np.log(np.pad(counts, (0, CLASSES * MEMBERS - len(counts))).reshape(CLASSES, MEMBERS) + 0.5)
    random = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    classes, members = random(HIDDEN + 1, CLASSES), random(CLASSES, HIDDEN + 1, MEMBERS)
    classes[-1] = np.logaddexp.reduce(share, 1) - np.logaddexp.reduce(share, None)
    members[:, -1] = share - np.logaddexp.reduce(share, 1)[:, None]
    return Network(random(CLASSES * MEMBERS, 3 * HIDDEN), random(HIDDEN, 3 * HIDDEN), classes, members)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(net: Network, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """State after ``word``, and the gates, candidate and recurrent part that gave it."""
    given, past = net.inputs[word], state @ net.recurrent
    gates = _sigmoid(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
    return fresh + keep * (state - fresh), keep, reset, fresh, past[:, 2 * HIDDEN:]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _by_class(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every class that occurs, with the positions of its words."""
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(cuts)):
        yield c, order[cuts[c]:cuts[c + 1]]


def log_probabilities(net: Network, state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each word after its state."""
    found = np.empty(len(word), np.float32)
    for at in range(0, len(word), _OUTPUTS):
        s, group, member = state[at:at + _OUTPUTS], *np.divmod(word[at:at + _OUTPUTS], MEMBERS)
        own = _log_softmax(s @ net.classes[:-1] + net.classes[-1])[np.arange(len(s)), group]
        for c, these in _by_class(group):
            inside = _log_softmax(s[these] @ net.members[c, :-1] + net.members[c, -1])
            own[these] += inside[np.arange(len(these)), member[these]]
        found[at:at + _OUTPUTS] = own
    return found


def score_texts(net: Network, words: np.ndarray, bounds: np.ndarray, window: int = 32) -> np.ndarray:
    """Log probability of every whole text, its end included.

    Text ``i`` is ``words[bounds[i]:bounds[i + 1]]``. All texts advance together,
    window by window; the state at the end of a window starts the next one.
    """
    length = np.diff(bounds) + 1
    order = np.argsort(-length, kind="stable")
    length, first = length[order], bounds[:-1][order]
    state = np.zeros((len(order), HIDDEN), np.float32)
    last = np.full(len(order), END)
    total = np.zeros(len(order))
    for at in range(0, int(length[0]) if len(length) else 0, window):
        states, targets, owners = [], [], []
        for t in range(at, min(at + window, int(length[0]))):
            active = int(np.searchsorted(-length, -t))
            state, last = state[:active], last[:active]
            state = step(net, last, state)[0]
            ended = length[:active] == t + 1
            last = np.where(ended, END, words[np.minimum(first[:active] + t, len(words) - 1)] if len(words) else END)
            states.append(state)
            targets.append(last)
            owners.append(np.arange(active))
        found = log_probabilities(net, np.concatenate(states), np.concatenate(targets))
        total += np.bincount(np.concatenate(owners), found, len(total))
    result = np.empty(len(order))
    result[order] = total
    return result


def slopes(net: Network, words: np.ndarray, before: np.ndarray, state: np.ndarray) -> tuple[list, np.ndarray, float]:
    """Gradient of the log probability of one window (steps, streams), its last state and mean loss.

    The gradient is cut at the start of the window; the state is not. Negative
    words fill up the ends of streams and count for nothing.
    """
    steps, streams = words.shape
    past, parts, given = [state], [], np.vstack([before, words[:-1]])
    for t in range(steps):
        # A text starts from an empty state.
        past[-1] = np.where((given[t] == END)[:, None], 0, past[-1]).astype(np.float32)
        new, *rest = step(net, given[t], past[-1])
        past.append(new)
        parts.append(rest)
    states, target = np.concatenate(past[1:]), words.ravel()
    real = np.flatnonzero(target >= 0)
    group, member = np.divmod(target[real], MEMBERS)
    row = np.arange(len(real))
    whole = np.column_stack([states[real], np.ones(len(real), np.float32)])
    by_class = _log_softmax(whole @ net.classes)
    chosen = by_class[row, group]
    wrong = -np.exp(by_class)
    wrong[row, group] += 1
    found = [np.zeros_like(w) for w in net]
    found[2] = whole.T @ wrong
    pull = np.zeros((len(target), HIDDEN), np.float32)
    pull[real] = wrong @ net.classes[:-1].T
    for c, these in _by_class(group):
        by_member = _log_softmax(whole[these] @ net.members[c])
        own = np.arange(len(these)), member[these]
        chosen[these] += by_member[own]
        wrong = -np.exp(by_member)
        wrong[own] += 1
        found[3][c] = whole[these].T @ wrong
        pull[real[these]] += wrong @ net.members[c, :-1].T
    loss = -float(chosen.mean())
    pull = pull.reshape(steps, streams, HIDDEN)
    ahead, into_words = np.zeros((streams, HIDDEN), np.float32), np.empty((steps, streams, 3 * HIDDEN), np.float32)
    for t in reversed(range(steps)):
        keep, reset, fresh, recurrent = parts[t]
        up = pull[t] + ahead
        into = up * (1 - keep) * (1 - fresh**2)
        gate = up * (past[t] - fresh) * keep * (1 - keep)
        opened = into * recurrent * reset * (1 - reset)
        into_words[t] = np.hstack([gate, opened, into])
        inner = np.hstack([gate, opened, into * reset])
        found[1] += past[t].T @ inner
        ahead = np.where((given[t] == END)[:, None], 0, up * keep + inner @ net.recurrent.T)
    order = np.argsort(given, axis=None, kind="stable")
    word, first = np.unique(given.ravel()[order], return_index=True)
    found[0][word] = np.add.reduceat(into_words.reshape(-1, 3 * HIDDEN)[order], first)
    return found, past[-1], loss


def _climb(net: Network, found: list, mean: list, square: list, done: int, rate: float) -> None:
    """Move the weights along their gradient, each by its own scale; ``done`` counts the updates from 1."""
    pace = rate * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
    for w, g, m, s in zip(net, found, mean, square):
        m += 0.1 * (g - m)
        s += 0.01 * (g * g - s)
        w += (pace * m / (np.sqrt(s) + 1e-6)).astype(np.float32)


def train(words: np.ndarray, counts: np.ndarray, streams: int = 32, window: int = 20, passes: int = 2,
          least_steps: int = 500, rate: float = 0.01) -> Network:
    """Truncated backpropagation through time over texts that follow each other, each with its ``END``.

    Few words are gone through more often, until there are ``least_steps`` updates.
    """
    net = new_network(counts)
    if 0 < len(words) < streams * window:
        # Too few for one update: let them follow each other several times.
        words = np.tile(words, -(-streams * window // len(words)))
    columns = len(words) // streams
    table = words[:columns * streams].reshape(streams, columns).T
    mean, square = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    passes = max(passes, -(-least_steps // (columns // window))) if columns >= window else 0
    done, total = 0, passes * (columns // window)
    for _ in range(passes):
        state, before = np.zeros((streams, HIDDEN), np.float32), np.full(streams, END)
        for at in range(0, columns - window + 1, window):
            part = table[at:at + window]
            found, state, _ = slopes(net, part, before, state)
            before = part[-1]
            done += 1
            _climb(net, [g / part.size for g in found], mean, square, done, rate * (1 - done / (total + 1)))
    return net


def train_on(net: Network, batches: Iterable[np.ndarray], streams: int = 512, window: int = 20,
             rate: float = 0.001) -> tuple[Network, int]:
    """Go on training a copy of ``net`` with every word of the batches once; also return how many there were."""
    net = Network(*(w.copy() for w in net))
    mean, square = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    done = tokens = 0
    for words in batches:
        tokens += len(words)
        used = min(streams, -(-len(words) // window))
        columns = -(-len(words) // max(used * window, 1)) * window
        table = np.full(used * columns, -1)
        table[:len(words)] = words
        table = table.reshape(used, columns).T if used else table.reshape(0, 0)
        state, before = np.zeros((used, HIDDEN), np.float32), np.full(used, END)
        for at in range(0, len(table), window):
            part = table[at:at + window]
            found, state, _ = slopes(net, part, before, state)
            before = part[-1]
            done += 1
            _climb(net, [g / np.count_nonzero(part >= 0) for g in found], mean, square, done, rate)
    return net, tokens
