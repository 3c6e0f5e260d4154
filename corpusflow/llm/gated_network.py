"""A gated recurrent network over words, in numpy, with a class-factored softmax.

The chance of a word is that of its class times that of the word in its class, so
a step costs about the square root of the vocabulary.  Frequent words are listed;
all others fall into tail classes, whose inner chances come from word counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Steps through which errors flow back; the state itself carries on.
STEPS = 32
LANES_TRAINING, LANES_SCORING = 256, 512
#: Training reads documents up to this length whole, and longer ones up to a lane's mean; scoring reads all whole.
LONGEST_TRAINING = 1024
RATE = 0.015
#: Rows of one product, and weights that change together: as many as a processor's cache holds.
ROWS_AT_ONCE, WEIGHTS_AT_ONCE = 1024, 16384


@dataclass(frozen=True)
class Shape:
    """Sizes of the network: token 0 ends a document, then listed words, then tail classes."""

    hidden: int
    in_class: int
    listed: int
    tails: int

    @property
    def word_classes(self) -> int:
        return -(-self.listed // self.in_class)

    @property
    def tokens(self) -> int:
        return 1 + self.listed + self.tails

    def parts(self) -> dict[str, tuple[int, ...]]:
        h, words = self.hidden, self.word_classes * self.in_class
        return {
            "into": (self.tokens, 3 * h),
            "again": (h, 3 * h),
            "classes": (h, self.word_classes + self.tails + 1),
            "class_base": (self.word_classes + self.tails + 1,),
            "words": (words, h),
            "word_base": (words,),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in self.parts().items():
            size = int(np.prod(shape))
            out[name], at = flat[at : at + size].reshape(shape), at + size
        return out

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Word classes come first, then tail classes, then the end of a document."""
        by_word = (tokens - 1) // self.in_class
        return np.where(tokens == 0, self.word_classes + self.tails, np.where(tokens <= self.listed, by_word, tokens - 1 - self.listed + self.word_classes))


def fresh_weights(shape: Shape, counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Small random weights, and biases that start from the counts of the tokens."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.parts().values()), np.float32)
    w = shape.split(flat)
    for name in ("into", "again"):
        w[name][:] = rng.normal(0, 0.15, w[name].shape)
    share = np.bincount(shape.classes_of(np.arange(shape.tokens)), counts + 0.5, len(w["class_base"]))
    w["class_base"][:] = np.log(share / share.sum() + 1e-12)
    w["word_base"][:] = -30
    w["word_base"][: shape.listed] = np.log(counts[1 : 1 + shape.listed] + 0.5)
    return flat


def _with_one(states: np.ndarray) -> np.ndarray:
    """States with a last column of ones, which meets the biases in a product."""
    out = np.ones((len(states), states.shape[1] + 1), np.float32)
    out[:, :-1] = states
    return out


def _tables(shape: Shape, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For classes and for words, one row each: weights, bias and a one, which sums up chances in a product."""
    ones = np.ones((len(w["word_base"]), 1), np.float32)
    classes = np.hstack([w["classes"].T, w["class_base"][:, None], ones[:1].repeat(len(w["class_base"]), 0)])
    return classes, np.hstack([w["words"], w["word_base"][:, None], ones])


def _states(w: dict[str, np.ndarray], tokens: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The state after each step; ``fresh`` marks the first token of a document."""
    h, half = state.shape[1], np.float32(0.5)
    size = np.full(3 * h, half)
    size[2 * h :] = 1
    x, again = w["into"][tokens] * size, w["again"] * size
    going = (~fresh).astype(np.float32)[:, :, None]
    out, before, new = (np.empty((len(tokens), *state.shape), np.float32) for _ in range(3))
    gates, r = np.empty((len(tokens), len(state), 2 * h), np.float32), np.empty(x.shape, np.float32)
    for t in range(len(tokens)):
        state = np.multiply(state, going[t], out=before[t])
        back, gate, fill = np.matmul(state, again, out=r[t]), gates[t], new[t]
        np.add(x[t, :, : 2 * h], back[:, : 2 * h], out=gate)
        np.tanh(gate, out=gate)
        gate *= half
        gate += half
        np.multiply(gate[:, h:], back[:, 2 * h :], out=fill)
        fill += x[t, :, 2 * h :]
        np.tanh(fill, out=fill)
        state = np.subtract(state, fill, out=out[t])
        state *= gate[:, :h]
        state += fill
    if keep is not None:
        keep.update(before=before, gates=gates, new=new, r=r[:, :, 2 * h :], going=going)
    return out


def _by_class(shape: Shape, ordered: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """The rows and the words of each word class, where rows are in the order of their tokens."""
    bounds = np.searchsorted(ordered, 1 + np.arange(shape.word_classes + 1) * shape.in_class)
    bounds[-1] = np.searchsorted(ordered, shape.listed + 1)
    for c in np.flatnonzero(np.diff(bounds)).tolist():
        yield slice(bounds[c], bounds[c + 1]), slice(c * shape.in_class, (c + 1) * shape.in_class)


def _parts(size: int) -> Iterator[slice]:
    """Rows whose chances of all classes stay in a processor's cache."""
    return (slice(at, at + ROWS_AT_ONCE) for at in range(0, size, ROWS_AT_ONCE))


def token_scores(shape: Shape, w: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log chances of the targets; those of a tail stop at its class."""
    order = np.argsort(targets, kind="stable")
    ordered, seen = targets[order], _with_one(states[order])
    by_class, by_word = _tables(shape, w)
    found = np.einsum("ij,ij->i", seen, by_class[shape.classes_of(ordered), :-1])
    listed = slice(*np.searchsorted(ordered, [1, shape.listed + 1]))
    found[listed] += np.einsum("ij,ij->i", seen[listed], by_word[ordered[listed] - 1, :-1])

    def all_chances(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        logits = rows @ table[:, :-1].T
        return np.log(np.exp(logits, out=logits) @ table[:, -1])

    for at in _parts(len(seen)):
        found[at] -= all_chances(seen[at], by_class)
    for at, words in _by_class(shape, ordered):
        found[at] -= all_chances(seen[at], by_word[words])
    out = np.empty_like(found)
    out[order] = found
    return out


def lanes_of(lengths: np.ndarray, lanes: int) -> list[np.ndarray]:
    """Deal documents into lanes of similar length, the longest lane first."""
    order = np.argsort(-lengths, kind="stable")
    lanes = max(1, min(lanes, len(lengths)))
    heap = [(0, i) for i in range(lanes)]
    held: list[list[int]] = [[] for _ in range(lanes)]
    for doc in order.tolist():
        size, lane = heap[0]
        held[lane].append(doc)
        heapq.heapreplace(heap, (size + int(lengths[doc]), lane))
    return [np.array(held[lane]) for _, lane in sorted(heap, key=lambda x: (-x[0], x[1]))]


def _grid(tokens: np.ndarray, ends: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Targets, their documents (-1 past a lane's end) and first tokens, as steps by lanes."""
    starts = np.concatenate([[0], ends[:-1]])
    dealt = lanes_of(ends - starts, lanes)
    steps = max(int((ends - starts)[docs].sum()) for docs in dealt)
    targets, docs_at = np.zeros((len(dealt), steps), np.int32), np.full((len(dealt), steps), -1, np.int32)
    fresh = np.zeros((len(dealt), steps), bool)
    for lane, docs in enumerate(dealt):
        at = 0
        for doc in docs.tolist():
            size = int(ends[doc] - starts[doc])
            targets[lane, at : at + size] = tokens[starts[doc] : ends[doc]]
            docs_at[lane, at : at + size] = doc
            fresh[lane, at] = True
            at += size
    return np.ascontiguousarray(targets.T), np.ascontiguousarray(docs_at.T), np.ascontiguousarray(fresh.T)


def _inputs(targets: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Each step reads the token before; a document starts from the end token."""
    before = np.concatenate([np.zeros((1, targets.shape[1]), targets.dtype), targets[:-1]])
    before[fresh] = 0
    return before


def score_documents(shape: Shape, flat: np.ndarray, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The natural log chance of each whole document (its tokens run up to ``ends``).

    The state carries on from window to window, so a document of any length is
    scored as one sequence.
    """
    w, out = shape.split(flat), np.zeros(len(ends))
    if not len(ends):
        return out
    targets, docs, fresh = _grid(tokens, ends, LANES_SCORING)
    inputs = _inputs(targets, fresh)
    state = np.zeros((targets.shape[1], shape.hidden), np.float32)
    for at in range(0, len(targets), STEPS):
        live = int((docs[at] >= 0).sum())
        part = slice(at, at + STEPS), slice(0, live)
        states = _states(w, inputs[part], fresh[part], state[:live])
        state = states[-1]
        real = docs[part] >= 0
        out += np.bincount(docs[part][real], token_scores(shape, w, states[real], targets[part][real]), len(out))
    return out


def _add_rows(out: np.ndarray, ordered: np.ndarray, rows: np.ndarray) -> None:
    """Add up the rows of each place; ``ordered`` has their places, in order, and ``out`` is zero."""
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    out[ordered[first]] = np.add.reduceat(rows, first, axis=0)


def _pull(seen: np.ndarray, table: np.ndarray, scale: np.float32) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of the log of the summed chances, times ``scale``: by weights and biases, and by the states.

    States lie between -1 and 1, so the logits stay small.
    """
    chances = seen @ table[:, :-1].T
    np.exp(chances, out=chances)
    back = chances @ table
    share = scale / back[:, -1:]
    return chances.T @ (seen * share), back[:, :-2] * share


def gradients(shape: Shape, w: dict[str, np.ndarray], inputs: np.ndarray, fresh: np.ndarray, targets: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of the mean loss of one window, and the state after it."""
    kept: dict[str, np.ndarray] = {}
    states = _states(w, inputs, fresh, state, kept)
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.parts().values()), np.float32)
    g, h = shape.split(flat), shape.hidden

    places = np.flatnonzero(real)
    order = np.argsort(targets.ravel()[places], kind="stable")
    places = places[order]
    ordered, seen = targets.ravel()[places], _with_one(states.reshape(-1, h)[places])
    scale = np.float32(1 / max(1, len(ordered)))
    by_class, by_word = _tables(shape, w)
    # What the right answers pull, then what all chances push.
    right = np.zeros((shape.tokens, h + 1), np.float32)
    if len(ordered):
        _add_rows(right, ordered, seen * scale)
    listed = slice(*np.searchsorted(ordered, [1, shape.listed + 1]))
    to_state = by_class[shape.classes_of(ordered), :h] * -scale
    to_state[listed] -= by_word[ordered[listed] - 1, :h] * scale
    word_pull = np.zeros((len(by_word), h + 1), np.float32)
    word_pull[: shape.listed] = -right[1 : 1 + shape.listed]
    class_pull = np.concatenate([word_pull.reshape(shape.word_classes, -1, h + 1).sum(1), -right[1 + shape.listed :], -right[:1]])
    for at in _parts(len(seen)):
        pull, push = _pull(seen[at], by_class, scale)
        class_pull += pull
        to_state[at] += push
    for at, words in _by_class(shape, ordered):
        pull, push = _pull(seen[at], by_word[words], scale)
        word_pull[words] += pull
        to_state[at] += push
    g["classes"][:], g["class_base"][:] = class_pull[:, :h].T, class_pull[:, h]
    g["words"][:], g["word_base"][:] = word_pull[:, :h], word_pull[:, h]

    down = np.zeros_like(states)
    down.reshape(-1, h)[places] = to_state
    before, new, r, going = (kept[name] for name in ("before", "new", "r", "going"))
    z, reset = kept["gates"][:, :, :h], kept["gates"][:, :, h:]
    # How an error of each state reaches the gates and the new content, first as input, then through the state before.
    slopes = np.empty((*inputs.shape, 3, h), np.float32)
    np.multiply(1 - z, 1 - new * new, out=slopes[:, :, 2])
    np.multiply(before - new, z * (1 - z), out=slopes[:, :, 0])
    np.multiply(slopes[:, :, 2] * r, reset * (1 - reset), out=slopes[:, :, 1])
    again = slopes.copy()
    again[:, :, 2] *= reset
    back, carry = np.ascontiguousarray(w["again"].T), np.zeros_like(state)
    for t in range(len(inputs) - 1, -1, -1):
        error = down[t]
        error += carry
        again[t] *= error[:, None]
        carry = again[t].reshape(-1, 3 * h) @ back
        carry += error * z[t]
        carry *= going[t]
    slopes *= down[:, :, None]
    g["again"][:] = before.reshape(-1, h).T @ again.reshape(-1, 3 * h)
    order = np.argsort(inputs, axis=None, kind="stable")
    _add_rows(g["into"], inputs.ravel()[order], slopes.reshape(-1, 3 * h)[order])
    return flat, states[-1]


def training_parts(tokens: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the parts, where only documents over ``limit`` are cut, and the token before each part (0 for a new document)."""
    starts = np.concatenate([[0], ends[:-1]])
    long = np.flatnonzero(ends - starts > limit)
    cuts = np.concatenate([np.arange(starts[i] + limit, ends[i], limit) for i in long]) if len(long) else np.zeros(0, np.int64)
    before = np.zeros(len(ends) + len(cuts), tokens.dtype)
    parts = np.union1d(ends, cuts).astype(np.int64)
    before[np.searchsorted(parts, cuts) + 1] = tokens[cuts - 1]
    return parts, before


class Trainer:
    """Adam over the windows of all documents that it is given."""

    def __init__(self, shape: Shape, flat: np.ndarray, rate: float = RATE):
        self.shape, self.flat, self.rate = shape, flat.copy(), rate
        self.mean, self.square, self.steps = np.zeros_like(flat), np.zeros_like(flat), 0

    def learn(self, tokens: np.ndarray, ends: np.ndarray) -> None:
        """One pass.  Documents longer than a mean lane are cut, so that all lanes stay busy to the end."""
        ends, before = training_parts(tokens, ends, max(LONGEST_TRAINING, len(tokens) // LANES_TRAINING))
        targets, docs, fresh = _grid(tokens, ends, LANES_TRAINING)
        inputs = _inputs(targets, fresh)
        inputs[fresh] = before[docs[fresh]]
        state = np.zeros((targets.shape[1], self.shape.hidden), np.float32)
        for at in range(0, len(targets), STEPS):
            live = int((docs[at] >= 0).sum())
            part = slice(at, at + STEPS), slice(0, live)
            grad, state = gradients(self.shape, self.shape.split(self.flat), inputs[part], fresh[part], targets[part], docs[part] >= 0, state[:live])
            norm = float(np.sqrt(grad @ grad))
            if norm > 1:
                grad /= norm
            self.follow(grad)

    def follow(self, grad: np.ndarray) -> None:
        """Change all weights by one step."""
        self.steps += 1
        fix = np.float32(self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
        room = np.empty(WEIGHTS_AT_ONCE, np.float32)
        for at in range(0, len(grad), WEIGHTS_AT_ONCE):
            part = slice(at, at + WEIGHTS_AT_ONCE)
            new, mean, square, weights = grad[part], self.mean[part], self.square[part], self.flat[part]
            change = np.subtract(new, mean, out=room[: len(new)])
            change *= np.float32(0.1)
            mean += change
            np.multiply(new, new, out=change)
            change -= square
            change *= np.float32(0.01)
            square += change
            np.sqrt(square, out=change)
            change += np.float32(1e-7)
            np.divide(mean, change, out=change)
            change *= fix
            weights -= change
