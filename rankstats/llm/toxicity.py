"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

A word comes in with what labelled texts say about it and about its character n-grams, so that new forms of
a known insult are recognised. The network reads overlapping windows of words, attention picks out what
matters in each, and a text is as toxic as its worst window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.llm import recurrent
from rankstats.llm.common import in_slices, unit_hash

#: Words of a window, and from one window's start to the next.
WINDOW, STRIDE = 48, 32
UNITS = 8
TRAINING_STEPS = 400
#: Bounds of the sample: texts of each label, and characters of a text. Longer texts are scored like all
#: others, but not learned from.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 20_000

GRAM = 5
#: Texts of average toxicity that a word's own texts are weighed against.
PRIOR_TEXTS = 5.0
CACHED_TOKENS = 400_000
LETTERS = re.compile(r"[^\W\d_]+")


def grams_of(word: str) -> set[str]:
    """Character n-grams of a word with marks at its ends; the whole word if it is shorter."""
    marked = f"<{word}>"
    return {marked[i : i + GRAM] for i in range(max(1, len(marked) - GRAM + 1))}


class Evidence:
    """How much more often than average texts with a word, or with an n-gram, are toxic, as log odds."""

    def __init__(self, texts: list[str], labels: list[int]):
        words, grams = (Counter(), Counter()), (Counter(), Counter())
        known: dict[str, set[str]] = {}
        for text, label in zip(texts, labels, strict=True):
            found = set(LETTERS.findall(text.lower()))
            parts: set[str] = set()
            for word in found:
                if word not in known:
                    known[word] = grams_of(word)
                parts |= known[word]
            words[label].update(found)
            grams[label].update(parts)
        share = min(max(sum(labels) / max(1, len(labels)), 1e-3), 1 - 1e-3)
        self.words, self.grams = self.odds(*words, share), self.odds(*grams, share)

    @staticmethod
    def odds(clean: Counter, toxic: Counter, share: float) -> dict[str, float]:
        """Entries that move the odds; single clean texts with an entry say next to nothing."""
        base = np.log(share / (1 - share))
        names = [*toxic, *(w for w, n in clean.items() if n > 2 and w not in toxic)]
        bad = np.array([toxic[w] for w in names], float) + PRIOR_TEXTS * share
        good = np.array([clean[w] for w in names], float) + PRIOR_TEXTS * (1 - share)
        return dict(zip(names, (np.log(bad / good) - base).tolist(), strict=True))

    def of(self, token: str) -> tuple[float, float, float, float]:
        """The inputs for a token: its worst word, and its worst and mean n-gram, and whether it's known."""
        worst = (0.0, 0.0, 0.0, 0.0)
        for i, word in enumerate(LETTERS.findall(token.lower())):
            grams = [self.grams.get(g, 0.0) for g in grams_of(word)]
            own = (self.words.get(word, 0.0), max(grams), sum(grams) / len(grams), float(word in self.words))
            worst = own if not i else max(worst, own, key=lambda x: x[0] + x[1])
        return worst


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: recurrent.Weights | None
    share: float


def window_starts(words: int) -> range:
    """First words of the windows of a text; together they cover all its words."""
    return range(0, max(1, words - WINDOW + STRIDE), STRIDE)


def fit(texts: list[str], labels: list[int], share: float | None = None, steps: int = TRAINING_STEPS) -> ToxicityModel:
    """Train on whole texts with labels 0 and 1; ``share`` of all texts, of which these are a sample, are toxic.

    Each half of the texts is read with the evidence of the other, so that the network learns how far to trust
    evidence on new texts. It learns from the window of each text with the most evidence. Without texts of
    both labels there is no network, and all scores are the share of toxic texts.
    """
    here = sum(labels) / len(labels) if labels else 0.0
    share = here if share is None else share
    if here in (0.0, 1.0):
        return ToxicityModel(Evidence([], []), None, share)
    # Both halves get every second text of each label.
    order = sorted(range(len(texts)), key=lambda i: labels[i])
    x, filled, y = np.zeros((len(texts), WINDOW, 4), np.float32), np.zeros((len(texts), WINDOW), bool), np.zeros(len(texts))
    for half in (0, 1):
        other = order[1 - half :: 2]
        table = InputTable(Evidence([texts[i] for i in other], [labels[i] for i in other]))
        for i in order[half::2]:
            rows = table.inputs(texts[i])
            strong = np.concatenate([[0], np.cumsum(np.maximum(rows[:, 0] + rows[:, 1] - 2, 0))])
            start = max(window_starts(len(rows)), key=lambda s: strong[min(s + WINDOW, len(rows))] - strong[s])
            part = rows[start : start + WINDOW]
            x[i, : len(part)], filled[i, : len(part)], y[i] = part, True, labels[i]
    filled[:, 0] = True
    weights = recurrent.train(x, filled, y, UNITS, steps)
    # A sample with more toxic texts than usual would raise all scores.
    weights["shift"] += np.float32(np.log(share / (1 - share)) - np.log(here / (1 - here)))
    return ToxicityModel(Evidence(texts, labels), weights, share)


class InputTable(dict):
    """Row numbers of tokens in ``rows``, their network inputs; row 0 is for no word at all."""

    def __init__(self, evidence: Evidence):
        super().__init__({"": 0})
        self.evidence = evidence
        self.rows = np.zeros((1024, 4), np.float32)

    def __missing__(self, token: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.evidence.of(token)
        self[token] = row
        return row

    def places(self, text: str) -> np.ndarray:
        tokens = text.split() or [""]
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))

    def inputs(self, text: str) -> np.ndarray:
        places = self.places(text)
        return self.rows[places]


class Scorer:
    """Scores texts; keeps the inputs of the tokens it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.table = InputTable(model.evidence)

    def windows(self, places: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Scores of windows given as rows of token numbers."""
        _, mask, gates = recurrent.gates_of(self.table.rows[places], filled, self.model.weights)
        return recurrent.sigmoid(recurrent.run(gates, mask, self.model.weights)[0])

    def score(self, texts: list[str | None], at_once: int = 512) -> np.ndarray:
        """The highest score of each text's windows, from 0 to 1."""
        if self.model.weights is None:
            return np.full(len(texts), self.model.share)
        out, held, owners = np.zeros(len(texts)), [], []

        def flush(least: int) -> None:
            while len(held) > least:
                some, who = held[:at_once], owners[:at_once]
                del held[:at_once], owners[:at_once]
                places = np.zeros((len(some), WINDOW), np.int32)
                filled = np.zeros((len(some), WINDOW), bool)
                for i, part in enumerate(some):
                    places[i, : len(part)], filled[i, : len(part)] = part, True
                np.maximum.at(out, who, self.windows(places, filled))

        for i, text in enumerate(texts):
            if len(self.table) > CACHED_TOKENS:
                flush(0)
                self.table = InputTable(self.model.evidence)
            places = self.table.places(text or "")
            for start in window_starts(len(places)):
                held.append(places[start : start + WINDOW])
                owners.append(i)
            flush(at_once)
        flush(0)
        return out


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    usable: Column | None = None,
    sample_texts: int = SAMPLE_TEXTS,
    sample_chars: int = SAMPLE_CHARS,
) -> ToxicityModel:
    """Learn from about ``sample_texts`` labelled texts of each label, of ``sample_chars`` or fewer characters.

    ``labels`` has ``key`` and ``label``, 0 or 1; null labels are left out, and a key counts as toxic if any of
    its rows does. Documents for which ``usable``, a condition on the key, isn't true are not learned from. The
    sample depends on the keys only.
    """
    marks = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).filter(F.lit(True) if usable is None else usable)
    marks = marks.groupBy(F.col(key).alias("id")).agg(F.max((F.col(label) > 0).cast("int")).alias("mark"))
    sizes = {r["mark"]: r["count"] for r in marks.groupBy("mark").count().collect()}
    share = {mark: min(1.0, sample_texts / n) for mark, n in sizes.items()}
    chance = F.when(F.col("mark") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    chosen = marks.filter(unit_hash(F.col("id")) < chance)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter(F.length("text") <= sample_chars)
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id", "text").select("text", "mark").collect()
    overall = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit([r["text"] for r in rows], [r["mark"] for r in rows], min(max(overall, 1e-4), 1 - 1e-4))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with each text's toxicity from 0 to 1 in a new column ``name``.

    Null, empty and blank texts are scored as a window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in in_slices(batches):
            scores = scorer.score(batch.column(batch.schema.get_field_index(text)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(scan, schema)
