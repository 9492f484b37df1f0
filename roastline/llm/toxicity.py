"""Toxic spans by a linear-chain conditional random field with two states.

Labels are known for documents, not for words. Training first labels the words: in toxic
documents, a word is toxic if it, or one of its beginnings, is many times more frequent in
toxic than in other documents. The field then learns weights for words, beginnings and
transitions from these labelled words. Forward-backward marginals give every word's
probability; a document's score is a logistic function of them, fitted to the documents'
labels, and its spans are the runs of words that are more likely toxic than not.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6, 7)
_SEGMENT = 64
_CACHE = 400_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which mark inflected forms."""
    return [word] + [f"{word[:k]}~" for k in _BEGINNINGS if len(word) > k]


@dataclass
class ToxicityModel:
    """``weights`` of the features, ``bias``, the transitions' odds and the logistic's terms."""
    weights: dict[str, float]
    bias: float
    moves: tuple[float, float, float]  # clean to toxic, toxic to clean, toxic to toxic
    terms: tuple[float, float, float]

    def odds(self, word: str) -> float:
        own = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return exp(min(30.0, max(-30.0, own)))


class _OddsOfWord(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        found = self.model.odds(word)
        if len(self) < _CACHE:
            self[word] = found
        return found


def marginals(odds: list[float], moves: tuple[float, float, float]) -> list[float]:
    """Each word's probability of the toxic state, by forward and backward odds."""
    into, out, stay = moves
    forward, x = [], None
    for e in odds:
        x = e if x is None else e * (into + stay * x) / (1.0 + out * x)
        forward.append(x)
    found, back = [], 1.0
    for e, x in zip(reversed(odds), reversed(forward)):
        both = x * back
        found.append(both / (1.0 + both))
        after = e * back
        back = (out + stay * after) / (1.0 + into * after)
    found.reverse()
    return found


def _summary(chances: list[float]) -> tuple[float, float, float]:
    return 1.0, log1p(sum(chances)), max(chances, default=0.0)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(rows: list[tuple[str, int, float]], rounds: int = 40) -> ToxicityModel:
    """Fit to ``(text, toxic, weight)`` rows; the weight undoes uneven sampling."""
    words = [[w.lower() for w in _WORD.findall(text or "")] for text, _, _ in rows]
    labels = np.array([label for _, label, _ in rows], float)
    if not labels.any() or labels.all():
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel({}, -30.0, (1.0, 1.0, 1.0), (30.0 * (2 * share - 1), 0.0, 0.0))
    seen = [Counter(), Counter()]
    for own, label in zip(words, labels):
        seen[int(label)].update({f for w in set(own) for f in features(w)})
    n_toxic, n_other = labels.sum(), len(labels) - labels.sum()
    # One in 40 toxic documents, so that no name or copied passage counts as toxic.
    least = max(3, n_toxic / 40)
    lexicon = {f for f, n in seen[1].items()
               if n >= least and n / n_toxic > 12 * (seen[0][f] + 0.5) / n_other}

    # Only features that are frequent enough to learn from; segments of equal length let all
    # sequences advance together.
    known = {f: k for k, f in enumerate(f for f, n in (seen[0] + seen[1]).items() if f in lexicon or n >= 3 * least)}
    tokens = list(chain.from_iterable(words))
    toxic_doc = np.repeat(labels, [len(w) for w in words])
    own_features = {w: [known[f] for f in features(w) if f in known] for w in set(tokens)}
    in_lexicon = {w for w in own_features if any(f in lexicon for f in features(w))}
    state = toxic_doc * np.fromiter((w in in_lexicon for w in tokens), bool, len(tokens))
    pad = -len(tokens) % _SEGMENT
    shape = (-1, _SEGMENT)
    real = np.concatenate((np.ones(len(tokens)), np.zeros(pad))).reshape(shape)
    state = np.concatenate((state, np.zeros(pad))).reshape(shape)
    each = [own_features[w] for w in tokens]
    place = np.repeat(np.arange(len(each)), [len(x) for x in each])
    feature = np.fromiter(chain.from_iterable(each), np.int64, len(place))

    # Bias, transitions and weights by Adagrad on the log-likelihood.
    weights, bias, moves = np.zeros(len(known)), -4.0, np.array([-3.0, 0.0, 0.0])
    size = np.full(len(known), 1e-6), 1e-6, np.full(3, 1e-6)
    pairs = np.array([((1 - state[:, :-1]) * state[:, 1:]).sum(),
                      (state[:, :-1] * (1 - state[:, 1:])).sum(), (state[:, :-1] * state[:, 1:]).sum()])
    for _ in range(rounds):
        score = np.bincount(place, weights[feature], len(tokens)) + bias
        odds = np.exp(np.clip(np.concatenate((score, np.full(pad, -30.0))), -30, 30)).reshape(shape)
        into, out, stay = np.exp(moves)
        forward, back = np.empty_like(odds), np.ones_like(odds)
        forward[:, 0] = odds[:, 0]
        for t in range(1, _SEGMENT):
            x = forward[:, t - 1]
            forward[:, t] = odds[:, t] * (into + stay * x) / (1 + out * x)
        for t in range(_SEGMENT - 1, 0, -1):
            after = odds[:, t] * back[:, t]
            back[:, t - 1] = (out + stay * after) / (1 + into * after)
        both = forward * back
        chance = both / (1 + both)
        x, after = forward[:, :-1], (odds * back)[:, 1:]
        total = 1 + into * after + out * x + stay * x * after
        expected = np.array([(into * after / total).sum(), (out * x / total).sum(),
                             (stay * x * after / total).sum()])
        miss = ((state - chance) * real).ravel()[:len(tokens)]
        slopes = (np.bincount(feature, miss[place], len(known)) - 0.01 * weights, miss.sum(),
                  pairs - expected - 0.1 * moves)
        size = tuple(s + g * g for s, g in zip(size, slopes))
        weights = weights + 0.7 * slopes[0] / np.sqrt(size[0])
        bias = bias + 0.3 * slopes[1] / np.sqrt(size[1])
        moves = np.clip(moves + 0.1 * slopes[2] / np.sqrt(size[2]), -8, 3)

    found = {f: float(weights[k]) for f, k in known.items() if abs(weights[k]) > 1e-3}
    model = ToxicityModel(found, float(bias), tuple(float(m) for m in np.exp(moves)), (0.0, 0.0, 0.0))
    odds_of = _OddsOfWord(model)
    seen_by = np.array([_summary(marginals([odds_of[w] for w in own], model.moves)) for own in words])
    terms, weight = np.zeros(3), np.array([w for _, _, w in rows])
    for _ in range(25):  # Newton's method, with a little ridge
        p = _logistic(seen_by @ terms)
        curve = (seen_by * (weight * p * (1 - p))[:, None]).T @ seen_by + 0.05 * np.eye(3)
        terms = terms + np.linalg.solve(curve, seen_by.T @ (weight * (labels - p)) - 0.05 * terms)
    model.terms = tuple(float(t) for t in terms)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_per_label: int = 1500) -> ToxicityModel:
    """Train on at most ``max_per_label`` documents of either label.

    They are drawn from ``labels`` by a hash of the ID, so the choice does not depend on
    partitions, and only their texts are gathered. Rows without a label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    counts = {label: n for label, n in known.groupBy("label").count().collect() if label in (0, 1)}
    taken = []
    for label, n in sorted(counts.items()):
        drawn = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_per_label)
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
        taken += [(text, int(label), n / min(n, max_per_label)) for text, in texts.select("text").collect()]
    mean = sum(w for *_, w in taken) / max(1, len(taken))
    return train([(text, label, w / mean) for text, label, w in taken])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` of toxic words for each text.

    Spans are half-open character ranges from the first to the last word of a run whose
    words are each more likely toxic than not. A null or empty text has no spans and the
    score of a document without toxic words.
    """
    def tag(texts: pd.Series) -> pd.DataFrame:
        odds_of, out = _OddsOfWord(model), []
        for text in texts:
            text = text or ""
            odds = [odds_of[w] for w in map(str.lower, _WORD.findall(text))]
            chances = marginals(odds, model.moves)
            one, total, most = _summary(chances)
            a, b, c = model.terms
            spans: list[dict] = []
            if most > 0.5:
                last = -2
                for k, (match, chance) in enumerate(zip(_WORD.finditer(text), chances)):
                    if chance > 0.5:
                        if last == k - 1:
                            spans[-1]["end"] = match.end()
                        else:
                            spans.append({"start": match.start(), "end": match.end()})
                        last = k
            out.append((float(_logistic(a * one + b * total + c * most)), spans))
        return pd.DataFrame(out, columns=["score", "spans"])

    kind = "score double, spans array<struct<start:int,end:int>>"
    return F.pandas_udf(tag, kind).asNondeterministic()(text)
