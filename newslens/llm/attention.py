"""A causal self-attention language model over subword ids, trained and run in numpy.

A text is scored in blocks.  A block's tokens attend to themselves and to the block before,
so windows overlap, but each token is scored once.  One attention layer predicts the class of
the next id; the id within its class follows from how often it comes after the previous id.
Classes group ids that occur in like company.  The attention layer learns what the wider
context adds to these frequencies.  Both come from all training texts: the layer's weights and
the moments of its gradient are one vector of fixed size, so tasks can learn from texts of their
own and average what they found.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 48
#: Ids with a row of their own in the tables; the last stands for all others, and for the start.
KEPT = 2048
BATCH = 96
RATE = 0.01
SHAPES = {"embed": (KEPT, WIDTH), "position": (2 * BLOCK, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
          "out": (WIDTH, CLASSES)}
#: 1 where a block's token may attend to one of the two blocks' tokens.
MASK = (np.arange(2 * BLOCK)[None, :] <= np.arange(BLOCK)[:, None] + BLOCK).astype(np.float32)
#: Largest exponent; keeps exponentials and their sums within 32-bit numbers.
MOST = np.float32(60)
#: Blocks scored at once; their arrays fit into a processor's cache.
SCORED_BLOCKS = 512


def cut_blocks(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``ids`` per block: inputs (-1: before the text) and targets (-1: after it),
    and each block's text."""
    n_blocks = -(-lengths // BLOCK)
    text = np.repeat(np.arange(len(lengths)), n_blocks)
    first = np.cumsum(lengths) - lengths
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)) * BLOCK
    inner = begin[:, None] + np.arange(-BLOCK, BLOCK) - 1
    targets = begin[:, None] + np.arange(BLOCK)
    return (np.where((inner >= 0) & (inner < lengths[text][:, None]), inner + first[text][:, None], -1),
            np.where(targets < lengths[text][:, None], targets + first[text][:, None], -1), text)


def exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(x) and its sums over the last axis, as a product, which is faster for short axes."""
    x = np.exp(np.clip(x, -MOST, MOST))
    return x, x @ np.ones((x.shape[-1], 1), np.float32)


@dataclass
class LanguageModel:
    """Tables by id: place (row), class, log probability by class and previous id; the layer."""

    place: np.ndarray
    other: np.ndarray
    kind: np.ndarray
    prior: np.ndarray
    within: np.ndarray
    layer: dict[str, np.ndarray]

    def attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.layer
        x = p["embed"][inputs] + p["position"]
        q, k, v = x[:, BLOCK:] @ p["q"], x @ p["k"], x @ p["v"]
        a = exponentials(q @ k.transpose(0, 2, 1) / np.float32(WIDTH**0.5))[0] * MASK
        a /= a @ np.ones((2 * BLOCK, 1), np.float32)
        return x, q, k, v, a, x[:, BLOCK:] + a @ v

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each text given as ids in a row."""
        total, places = np.zeros(len(lengths)), np.append(self.place[ids], KEPT - 1)
        inputs, targets, text = cut_blocks(ids, lengths)
        for i in range(0, len(text), SCORED_BLOCKS):
            own, aim = places[inputs[i : i + SCORED_BLOCKS]], targets[i : i + SCORED_BLOCKS]
            scored, after = aim >= 0, places[aim]
            before = own[:, BLOCK:]
            classes = self.attend(own)[-1] @ self.layer["out"] + self.prior[before]
            logs = np.take_along_axis(np.clip(classes, -MOST, MOST), self.kind[after][..., None], 2)[..., 0]
            logs = logs - np.log(exponentials(classes)[1][..., 0]) + self.within[before, after]
            logs += self.other[np.append(ids, 0)[aim]]
            np.add.at(total, text[i : i + SCORED_BLOCKS], np.where(scored, logs, 0).sum(1))
        return total / np.log(10)


def classes_of(pairs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Groups ids by the ids before and after them: k-means on the leading singular vectors."""
    both = np.sqrt(np.hstack([pairs, pairs.T]))
    both /= np.linalg.norm(both, axis=1, keepdims=True) + 1e-9
    project = both @ (both.T @ (both @ rng.normal(size=(both.shape[1], 32))))
    points = np.linalg.qr(project)[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    centres = points[np.argsort(-pairs.sum(0))[:CLASSES]]
    for _ in range(15):
        kind = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, kind, points)
        centres = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)
    return kind


def layer_of(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The layer's matrices as views of its weights."""
    cuts = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(weights, cuts[:-1]))}


def fit_tables(single: np.ndarray, pairs: np.ndarray, place: np.ndarray, seed: int = 0) -> LanguageModel:
    """The model before its layer has learned.  ``single``: counts per id; ``pairs``: counts
    (before, after) per place; ``place``: each id's place."""
    rng = np.random.default_rng(seed)
    kind = classes_of(pairs, rng)
    hot = np.eye(CLASSES)[kind]
    rate = pairs.sum(0) + 0.5
    in_class = rate / (rate @ hot)[kind]
    by_class = pairs @ hot
    prior = np.log((by_class + 5 * np.maximum(rate @ hot / rate.sum(), 1e-9)) / (by_class.sum(1, keepdims=True) + 5))
    within = np.log((pairs + 3 * in_class) / (by_class[:, kind] + 3))
    smooth = single + 0.1
    rest = place == KEPT - 1
    other = np.where(rest, np.log(smooth / smooth[rest].sum()), 0)
    layer = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
    return LanguageModel(place, other.astype(np.float32), kind, prior.astype(np.float32), within.astype(np.float32), layer)


def first_state(model: LanguageModel) -> np.ndarray:
    """What learning starts from: the weights, two moments of their gradient, the steps taken."""
    weights = np.concatenate([model.layer[name].ravel() for name in SHAPES])
    return np.concatenate([weights, np.zeros(2 * len(weights) + 1, np.float32)])


def with_state(model: LanguageModel, state: np.ndarray) -> LanguageModel:
    """``model`` with the weights of ``state``, which it follows when these change."""
    return replace(model, layer=layer_of(state[:-1].reshape(3, -1)[0]))


def learn(model: LanguageModel, state: np.ndarray, ids: np.ndarray, lengths: np.ndarray, rate: float, repeats: int = 1) -> int:
    """Changes ``state`` by following the gradient over all blocks of the given texts, in random
    order and ``repeats`` times; returns the number of blocks."""
    model, (weights, first, second) = with_state(model, state), state[:-1].reshape(3, -1)
    inputs, targets, text = cut_blocks(ids, lengths)
    places, rng = np.append(model.place[ids], KEPT - 1), np.random.default_rng(len(text))
    for _ in range(repeats):
        for some in np.array_split(rng.permutation(len(text)), -(-len(text) // BATCH)):
            found = slopes(model, places[inputs[some]], model.kind[places[targets[some]]], targets[some] >= 0)
            slope = np.concatenate([found[name].ravel() for name in SHAPES])
            state[-1] += 1
            first += np.float32(0.1) * (slope - first)
            second += np.float32(0.01) * (slope * slope - second)
            near, far = (np.float32(1 - keep ** float(state[-1])) for keep in (0.9, 0.99))
            weights -= np.float32(rate) * first / near / (np.sqrt(second / far) + np.float32(1e-6))
    return len(text)


def slopes(model: LanguageModel, inputs: np.ndarray, kinds: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss of the classes ``kinds`` over scored positions."""
    p, scale = model.layer, np.float32(WIDTH**0.5)
    x, q, k, v, a, h = model.attend(inputs)
    d_out, sums = exponentials(h @ p["out"] + model.prior[inputs[:, BLOCK:]])
    d_out /= sums
    np.put_along_axis(d_out, kinds[..., None], np.take_along_axis(d_out, kinds[..., None], 2) - 1, 2)
    d_out *= (scored / max(1, scored.sum()))[..., None].astype(np.float32)
    flat = lambda m: m.reshape(-1, m.shape[-1])
    d_h = d_out @ p["out"].T
    d_a = d_h @ v.transpose(0, 2, 1)
    d_v = a.transpose(0, 2, 1) @ d_h
    d_s = a * (d_a - (d_a * a) @ np.ones((2 * BLOCK, 1), np.float32)) / scale
    d_q, d_k = d_s @ k, d_s.transpose(0, 2, 1) @ q
    d_x = d_k @ p["k"].T + d_v @ p["v"].T
    d_x[:, BLOCK:] += d_h + d_q @ p["q"].T
    cells = inputs[..., None] * WIDTH + np.arange(WIDTH)
    d_embed = np.bincount(cells.ravel(), d_x.ravel(), KEPT * WIDTH).astype(np.float32)
    return {"embed": d_embed, "position": d_x.sum(0), "q": flat(x[:, BLOCK:]).T @ flat(d_q), "k": flat(x).T @ flat(d_k),
            "v": flat(x).T @ flat(d_v), "out": flat(h).T @ flat(d_out)}
