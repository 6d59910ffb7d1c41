"""A small causal self-attention language model over subword ids, in numpy.

Ids are grouped into classes: frequent ids have one each, the others share a few by
frequency.  The model predicts the next class from the last one and from attention
over the ids before it; an id's share of its class is its share in training.  Ids that
start a word and ids that continue one never share a class, so the model also knows
how likely a word is to end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Classes of ids; the first stands for the start and end of a text.
CLASSES = 64
#: Classes shared by ids that are not among the most frequent.
SHARED = 24
WIDTH = 16
#: Ids scored at once in a window; a window also sees as many before them.
STRIDE = 16
_BLOCKS = 256
#: Largest size of a trained number in each table.  With these no score leaves the range in
#: which 32-bit exponentials are exact enough, so scores need no shift before them.
_LIMITS = {"query": 3, "key": 3, "distance": 3, "value": 2, "out": 2, "after": 15}


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as rows of ``STRIDE`` ids (-1: filled up), whether a row starts a text, and each row's text."""
    counts = [-(-len(i) // STRIDE) for i in ids]
    rows = np.full((sum(counts), STRIDE), -1, np.int64)
    flat, at = rows.reshape(-1), 0
    for own, n in zip(ids, counts):
        flat[at : at + len(own)] = own
        at += n * STRIDE
    text = np.repeat(np.arange(len(ids)), counts)
    return rows, np.diff(text, prepend=-1) > 0, text


#: What each id of a window may look at: everything up to itself.
_PAST = (np.arange(2 * STRIDE) <= np.arange(STRIDE)[:, None] + STRIDE).astype(np.float32)


@dataclass
class AttentionModel:
    """Every id's class and log share in it, which classes start a word, and the trained tables."""

    of_id: np.ndarray
    share: np.ndarray
    starts: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, last: np.ndarray, first: np.ndarray):
        """Class scores after each input; row i attends to itself and to row i - 1 of the same text."""
        w = self.weights
        query, key, value = w["query"][last], w["key"][last], w["value"][last]
        key, value = (np.concatenate([np.roll(x, 1, 0), x], 1) for x in (key, value))
        attend = query @ key.transpose(0, 2, 1)
        attend *= np.float32(WIDTH**-0.5)
        attend += w["distance"]
        np.exp(attend, out=attend)
        attend *= _PAST
        attend[first, :, :STRIDE] = 0
        total = attend @ np.ones((2 * STRIDE, 1), np.float32)
        seen = attend @ value / total
        return w["after"][last] + seen @ w["out"], (query, key, value, attend, total, seen)

    def word_log_probabilities(self, texts: list[np.ndarray], words: list[np.ndarray]) -> list[np.ndarray]:
        """Natural log of the probability of each word of each text and, last, of the text's end.

        ``words`` has the number of ids of each word.  Every id is scored once.  That a
        word ends where it does is part of its own probability, not of the next word's.
        """
        after = [np.append(self.of_id[t], 0) for t in texts]
        target, first, text = windows(after)
        last, _, _ = windows([np.append(0, a[:-1]) for a in after])
        own, start = np.zeros(target.shape, np.float32), np.zeros(target.shape, np.float32)
        sums = np.stack([np.ones(CLASSES, np.float32), self.starts.astype(np.float32)], 1)
        for i in range(0, len(target), _BLOCKS):
            j = max(0, i - 1)  # one row more, which the first row looks back at
            score, *_ = self._forward(np.maximum(last[j : i + _BLOCKS], 0), first[j : i + _BLOCKS])
            score = score[i - j :]
            own[i : i + _BLOCKS] = np.take_along_axis(score, np.maximum(target[i : i + _BLOCKS], 0)[:, :, None], 2)[:, :, 0]
            total = np.log(np.exp(score, out=score) @ sums)
            own[i : i + _BLOCKS] -= total[:, :, 0]
            start[i : i + _BLOCKS] = total[:, :, 1] - total[:, :, 0]
        rows = np.searchsorted(text, np.arange(len(texts)))
        own, start, found = own.ravel(), start.ravel(), []
        for ids, sizes, row in zip(texts, words, rows.tolist()):
            at = row * STRIDE
            each = own[at : at + len(ids) + 1].astype(np.float64)
            each[:-1] += self.share[ids]
            heads = np.append(np.cumsum(sizes) - sizes, len(ids)).astype(np.int64)
            opens = start[at + heads].astype(np.float64)
            found.append(np.add.reduceat(each, heads) - opens + np.append(opens[1:], 0.0))
        return found

    def _gradients(self, last: np.ndarray, first: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w, scale = self.weights, np.float32(WIDTH**-0.5)
        score, (query, key, value, attend, total, seen) = self._forward(np.maximum(last, 0), first)
        score = np.exp(score - score.max(2, keepdims=True))
        wrong = score / score.sum(2, keepdims=True)
        np.put_along_axis(wrong, np.maximum(target, 0)[:, :, None], np.take_along_axis(wrong, np.maximum(target, 0)[:, :, None], 2) - 1, 2)
        wrong *= ((target >= 0) / max(1, (target >= 0).sum())).astype(np.float32)[:, :, None]
        flat = wrong.reshape(-1, CLASSES)
        used = np.zeros((flat.shape[0], CLASSES), np.float32)
        used[np.arange(len(used)), np.maximum(last, 0).ravel()] = 1
        attend = attend / total
        d_seen = wrong @ w["out"].T
        d_attend = d_seen @ value.transpose(0, 2, 1)
        d_score = attend * (d_attend - (d_attend * attend).sum(2, keepdims=True))
        d_key, d_value = d_score.transpose(0, 2, 1) @ query * scale, attend.transpose(0, 2, 1) @ d_seen

        def own(x: np.ndarray) -> np.ndarray:
            return (x[:, STRIDE:] + np.roll(x[:, :STRIDE], -1, 0)).reshape(-1, WIDTH)

        return {
            "after": used.T @ flat,
            "out": seen.reshape(-1, WIDTH).T @ flat,
            "query": used.T @ (d_score @ key * scale).reshape(-1, WIDTH),
            "key": used.T @ own(d_key),
            "value": used.T @ own(d_value),
            "distance": d_score.sum(0),
        }


def untrained(count: np.ndarray, starters: np.ndarray, seed: int = 1) -> AttentionModel:
    """A model that has its classes but knows no context yet.

    ``count`` has how often each id occurs; ``starters`` tells for every id whether it starts a word.
    """
    rng = np.random.default_rng(seed)
    count = count + 0.1
    order = np.argsort(-count, kind="stable")
    alone = CLASSES - SHARED - 1
    of_id = np.zeros(len(count), np.int64)
    of_id[order[:alone]] = np.arange(1, alone + 1)
    for i, kind in enumerate((True, False)):
        rest = order[alone:][starters[order[alone:]] == kind]
        upto = np.cumsum(count[rest])
        band = (upto - count[rest]) / max(upto[-1:].sum(), 1e-9) * (SHARED // 2)
        of_id[rest] = alone + 1 + i * (SHARED // 2) + np.minimum(band.astype(int), SHARED // 2 - 1)
    share = np.log(count / np.bincount(of_id, count, CLASSES)[of_id])
    starts = np.zeros(CLASSES, bool)
    starts[of_id[starters]] = True
    starts[0] = True
    small = {"query": (CLASSES, WIDTH), "key": (CLASSES, WIDTH), "value": (CLASSES, WIDTH), "out": (WIDTH, CLASSES)}
    weights = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in small.items()}
    weights["after"] = np.zeros((CLASSES, CLASSES), np.float32)
    weights["distance"] = np.zeros((STRIDE, 2 * STRIDE), np.float32)
    return AttentionModel(of_id, share, starts, weights)


def pairs(classes: np.ndarray) -> np.ndarray:
    """How often each class follows each in a text, as ``before * CLASSES + after``; its start and end count as class 0."""
    around = np.concatenate([[0], classes, [0]]).astype(np.int64)
    return np.bincount(around[:-1] * CLASSES + around[1:], minlength=CLASSES**2)


def start_from_pairs(model: AttentionModel, count: np.ndarray) -> None:
    """Let the model begin with what the last class alone tells."""
    seen = count.reshape(CLASSES, CLASSES) + 0.05
    model.weights["after"] = np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32)


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All trained numbers in one row."""
    return np.concatenate([weights[name].ravel() for name in _LIMITS])


def shaped(numbers: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The tables that ``flat`` was given, which had the shapes of ``like``."""
    stops = np.cumsum([like[name].size for name in _LIMITS])
    return {name: part.reshape(like[name].shape).astype(np.float32) for name, part in zip(_LIMITS, np.split(numbers, stops[:-1]))}


def trained(model: AttentionModel, texts: list[np.ndarray], begun: float, done: float, least_steps: int, rows: int = 128, rate: float = 0.01, seed: int = 1) -> dict[str, np.ndarray]:
    """The model's tables after it went through all the texts, given as classes.

    ``begun`` and ``done`` say how much of the whole training is over before and after this, as
    steps get smaller towards its end.  Few texts are gone through until ``least_steps`` are made.
    """
    rng = np.random.default_rng(seed)
    model = AttentionModel(model.of_id, model.share, model.starts, {k: v.copy() for k, v in model.weights.items()})
    weights = model.weights
    after = [np.append(t, 0) for t in texts]
    target, first, _ = windows(after)
    last, _, _ = windows([np.append(0, a[:-1]) for a in after])
    cuts = np.arange(0, len(target), rows)
    order = np.concatenate([rng.permutation(cuts) for _ in range(max(1, -(-least_steps // max(1, len(cuts)))))])
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step, at in enumerate(order.tolist(), 1):
        cut = slice(at, at + rows)
        start = first[cut].copy()
        start[0] = True
        size = rate * (1 - begun - (done - begun) * step / (len(order) + 1)) / (1 - 0.9**step)
        for name, slope in model._gradients(last[cut], start, target[cut]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            weights[name] -= (size * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            np.clip(weights[name], -_LIMITS[name], _LIMITS[name], out=weights[name])
    return weights
