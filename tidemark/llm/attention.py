"""A small causal self-attention language model over subword ids, in numpy.

One attention layer mixes the ids so far into a state; the state weighs a few components,
each a distribution over all ids. So the probability of a given next id costs one product
per component instead of a sum over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

#: Places in a window, and how many of them repeat the end of the window before as context.
WINDOW, OVERLAP = 32, 8
#: Windows that are scored together, and that one training step covers.
BATCH, STEP = 256, 256
#: Ids that what was learned before counts for, next to those that a training pass reads.
MEMORY = 50_000
#: The highest score of a link from each place of a window to another; there is none to later places.
HIGHEST = np.where(np.tri(WINDOW), 60, -np.inf).astype(np.float32)


def total(x: np.ndarray, width: int = 0) -> np.ndarray:
    """Sums along the last axis, repeated to ``width`` columns or as many as before.

    For short rows a product is the fastest way, and full rows combine faster than single columns.
    """
    return x @ np.ones((x.shape[-1], width or x.shape[-1]), np.float32)


def turned(x: np.ndarray) -> np.ndarray:
    """The last two axes swapped in memory, which makes products of small matrices faster."""
    return np.ascontiguousarray(x.swapaxes(-1, -2))


def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the columns of ``a`` and ``b``, summed over all windows and places."""
    return (a.transpose(0, 2, 1) @ b).sum(axis=0)


def softmax(x: np.ndarray) -> np.ndarray:
    """Shares along the last axis by scores from -60 to 60; works in place."""
    np.clip(x, -60, 60, out=x)
    np.exp(x, out=x)
    x /= total(x)
    return x


def summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of each one's rows, which have an even number of 32-bit floats."""
    order = np.argsort(keys.astype(np.uint16) if keys.max() < 2**16 else keys, kind="stable")
    begin = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[begin]], np.add.reduceat(rows.take(order, axis=0).view(np.complex64), begin).view(np.float32)  # adds two columns at once


def cut(first: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts: where each begins, where its text ends, and its turn in the text.

    Text k reads the places from ``first[k]`` to before ``first[k + 1]``.
    """
    stride = WINDOW - overlap
    counts = np.maximum(-(-(np.diff(first) - overlap) // stride), 1)
    text = np.repeat(np.arange(len(counts)), counts)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + turn * stride, first[text + 1], turn


@dataclass
class AttentionModel:
    """Weights by name; ``lift`` tells how much likelier each component makes an id than ``common`` does.

    A ``smoothing`` share of every component follows ``common``, how often the whole corpus
    uses each id, so ids that training saw rarely keep a fair probability.
    """

    weights: dict[str, np.ndarray]
    common: np.ndarray
    smoothing: float = 0.02

    @classmethod
    def fresh(cls, counts: np.ndarray, width: int = 16, components: int = 16, seed: int = 1) -> AttentionModel:
        """A model before training; ``counts`` tells how common each id is."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(width)).astype(np.float32)
        common = ((counts + 0.5) / (counts + 0.5).sum()).astype(np.float32)
        lift = np.exp(0.5 * rng.standard_normal((len(counts), components))).astype(np.float32)
        return cls({"embed": draw(len(counts), width), "place": draw(WINDOW, width), "query": draw(width, width), "key": draw(width, width),
                    "value": draw(width, width), "out": draw(width, components), "lift": lift / (common @ lift)}, common)

    def mixtures(self) -> np.ndarray:
        """Each component's probability of every id, one row per id."""
        shares = self.weights["lift"] * self.common[:, None]
        return (1 - self.smoothing) * shares / shares.sum(axis=0) + self.smoothing * self.common[:, None]

    def forward(self, ids: np.ndarray, skip: int = 0) -> tuple[np.ndarray, ...]:
        """Component shares after each id of a batch of windows; each place attends to itself and those before.

        The first ``skip`` places are context only and get no shares.
        """
        w = self.weights
        size = ids.shape[1]
        x = w["embed"].take(ids, axis=0)
        x += w["place"][:size]
        q = x[:, skip:] @ self.matching()
        across = turned(x)
        links = q @ across
        np.minimum(links, HIGHEST[skip:size, :size], out=links)
        np.exp(links, out=links)
        sums = total(links, x.shape[-1])
        np.maximum(sums, 1e-20, out=sums)
        mean = links @ x
        mean /= sums
        y = mean @ w["value"]
        y += x[:, skip:]
        return softmax(y @ w["out"]), y, links, sums, mean, x, across, q

    def matching(self) -> np.ndarray:
        """Query and key weights as one: how a place's state asks for those of others."""
        return self.weights["query"] @ self.weights["key"].T * np.float32(len(self.weights["key"]) ** -0.5)

    def flat(self) -> np.ndarray:
        """All weights in one array of half precision."""
        return np.concatenate([w.ravel() for w in self.weights.values()]).clip(-6e4, 6e4).astype(np.float16)

    def holding(self, flat: np.ndarray) -> AttentionModel:
        """A model like this one with its own copy of other weights."""
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = zip(self.weights.items(), np.split(flat, cuts))
        return replace(self, weights={n: part.reshape(w.shape).astype(np.float32) for (n, w), part in parts})

    def train(self, texts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.15) -> int:
        """Learn from every id of batches of texts, given as for :meth:`score`; returns how many ids there were.

        The components are re-estimated from the ids that they account for; the other
        weights follow the gradient, each scaled by its own past.
        """
        w = self.weights
        expected = self.mixtures()
        expected *= MEMORY / expected.shape[1]
        past = {n: np.full_like(a, 1e-8) for n, a in w.items() if n != "lift"}
        sizes, seen = expected.sum(axis=0), 0
        for ids, first in texts:
            begin, end, _ = cut(first, 0)
            order = np.random.default_rng(len(begin)).permutation(len(begin))
            for low in range(0, len(order), STEP):
                part = order[low:low + STEP]
                places = begin[part][:, None] + np.arange(WINDOW)
                inside = places < end[part][:, None]
                places = np.minimum(places, len(ids) - 2)
                seen += int(inside.sum())
                for name, (rows, slope) in self._slopes(ids[places], ids[places + 1], inside, expected, sizes).items():
                    squares = past[name][rows] + slope * slope
                    past[name][rows] = squares
                    slope *= np.float32(rate)
                    slope /= np.sqrt(squares, out=squares)
                    w[name][rows] -= slope
        w["lift"] = expected / expected.sum(axis=0) / self.common[:, None]
        return seen

    def _slopes(self, ids: np.ndarray, following: np.ndarray, inside: np.ndarray, expected: np.ndarray, sizes: np.ndarray) -> dict[str, tuple]:
        """Rows and gradient of each weight for the mean negative log probability of the following ids.

        Adds to ``expected`` what each component accounts for, and its total to ``sizes``.
        """
        w, width = self.weights, self.weights["query"].shape[0]
        shares, y, links, sums, mean, x, across, q = self.forward(ids)
        credit = expected.take(following, axis=0)
        credit *= (1 - self.smoothing) / sizes
        credit += self.smoothing * self.common.take(following)[..., None]
        credit *= shares
        credit /= total(credit)
        credit[~inside] = shares[~inside] = 0
        d_out = np.subtract(shares, credit, out=shares)
        d_out /= np.float32(inside.sum())
        named, added = summed(following.reshape(-1), credit.reshape(-1, credit.shape[-1]))
        expected[named] += added
        sizes += added.sum(axis=0)
        d_y = d_out @ turned(w["out"])
        d_mean = d_y @ turned(w["value"])
        # Each link's slope is its own less the mean over its place's links; the mean is taken out of the sums instead.
        shared = total(d_mean * mean)
        d_mean /= sums
        d_links = d_mean @ across
        d_links *= links
        d_q = d_links @ x
        d_q -= shared * mean
        shared *= q
        shared /= sums
        d_mean -= shared
        d_x = links.transpose(0, 2, 1) @ d_mean
        d_x += d_links.transpose(0, 2, 1) @ q
        d_x += d_q @ turned(self.matching())
        d_x += d_y
        d_matching = over(x, d_q) * np.float32(width**-0.5)
        whole = slice(None)
        return {"embed": summed(ids.reshape(-1), d_x.reshape(-1, width)), "place": (whole, d_x.sum(axis=0)), "query": (whole, d_matching @ w["key"]),
                "key": (whole, d_matching.T @ w["query"]), "value": (whole, over(mean, d_y)), "out": (whole, over(y, d_out))}

    def score(self, ids: np.ndarray, first: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
        """Probability of every id after those before it in its text, as in :meth:`chances`."""
        return self.chances(ids, first, mixtures, np.ones(len(mixtures), bool))[0]

    def chances(self, ids: np.ndarray, first: np.ndarray, mixtures: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every id after those before it in its text, and that of any id of ``group`` in its place.

        A boundary id stands before, between and after the texts; text k begins with the one
        at ``first[k]`` and closes with the one at ``first[k + 1]``. The first id's own entry
        means nothing. Windows overlap, and each id is scored once, in the window that shows
        most of its context.
        """
        chosen, grouped = np.zeros((2, len(ids)), np.float32)
        together = mixtures[group].sum(axis=0)
        begin, end, turn = cut(first, OVERLAP)
        for skip, windows in ((0, np.flatnonzero(turn == 0)), (OVERLAP, np.flatnonzero(turn))):
            windows = windows[np.argsort(np.minimum(end - begin, WINDOW)[windows], kind="stable")]
            for low in range(0, len(windows), BATCH):
                part = windows[low:low + BATCH]
                size = int(min(WINDOW, (end[part] - begin[part]).max()))
                places = begin[part][:, None] + np.arange(size)
                shares = self.forward(ids.take(places, mode="clip"), skip)[0]
                after = np.where(places < end[part][:, None], places + 1, 0)[:, skip:]
                chosen[after] = np.einsum("ijk,ijk->ij", shares, mixtures.take(ids.take(after), axis=0))
                grouped[after] = shares @ together
        return chosen, grouped
