"""Language identification by words first, and by ever shorter character n-grams for unseen words.

A known word adds its log frequency in each language. A word that no training text has is scored by its
longest character n-grams that are known, from five characters down to one, with marks at both ends of
the word. The language with the greatest sum wins.

The model is fitted on a bounded sample of labelled texts, whose words it holds without exception. So it is
some tens of megabytes large, and every task can hold it. Within a task the score of each distinct token is worked out once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.llm.common import in_slices, stored, unit_hash

#: The prediction for a text without letters.
UNKNOWN = "und"
#: Bounds of the model: texts of each language to learn from, and languages.
SAMPLE_TEXTS = 2000
MAX_LANGUAGES = 200

LONGEST_GRAM = 5
#: Tokens whose scores a task keeps between batches.
CACHED_TOKENS = 400_000
#: Runs of characters that may be letters. Numbers such as fractions and circled digits are among them.
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``languages`` in order, and a row of scores (one for each language) for words and n-grams."""

    languages: list[str]
    words: dict[str, int] = field(default_factory=dict)
    grams: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None


def words_of(text: str) -> list[str]:
    """The runs of letters in a text."""
    found = LETTERS.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in text).split()


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with marks at its ends."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def grams_in_words(words: DataFrame) -> DataFrame:
    """``n, entry, lang, count`` of the n-grams of all words, from ``word, lang, count``; see ``grams_of``."""
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(marked)))).alias("n")
    cuts = F.transform(F.sequence(F.lit(1), F.length("marked") - F.col("n") + 1), lambda i: F.substr("marked", i, F.col("n")))
    grams = words.select("lang", "count", marked.alias("marked"), sizes).select("n", F.explode(cuts).alias("entry"), "lang", "count")
    return grams.groupBy("n", "entry", "lang").agg(F.sum("count").alias("count"))


def relative_scores(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequencies of each row's entry by language, less their mean over the languages."""
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0, keepdims=True))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def fit_languages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    usable: Column | None = None,
    sample_texts: int = SAMPLE_TEXTS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Learn every language that occurs, from about ``sample_texts`` texts of each, with all words of these texts.

    More than ``max_languages`` languages are an error, as the model grows with them.

    Rows with a null text or language, or for which ``usable`` is not true, are not learned from. The
    sample depends on the key only, so reruns give the same model. Without any usable row the model has
    no languages.
    """
    labelled = docs.filter(F.lit(True) if usable is None else usable).select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("lang")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled: raise max_languages, or leave rows out by usable")
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample_texts / r["count"]))])
    sample = labelled.filter(unit_hash(F.col("id")) < F.coalesce(F.try_element_at(share, "lang"), F.lit(0.0)))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counts = sample.select("lang", word).groupBy("lang", "word").count()
    counts = stored(counts, "language-words")
    entries = counts.select(F.lit(0).alias("n"), F.col("word").alias("entry"), "lang", "count").unionByName(grams_in_words(counts))
    languages = sorted(r["lang"] for r in sizes)
    columns = [F.sum(F.when(F.col("lang") == name, F.col("count"))).alias(str(i)) for i, name in enumerate(languages)]
    # As many rows as the sampled texts have words and n-grams.
    rows = entries.groupBy((F.col("n") == 0).alias("whole"), "entry").agg(*columns).orderBy("whole", "entry").toArrow()
    whole = rows.column("whole").to_numpy()
    table = np.stack([rows.column(str(i)).fill_null(0).to_numpy() for i in range(len(languages))], axis=1).astype(np.float64)
    names = rows.column("entry").to_pylist()
    n = len(names) - int(whole.sum())
    return LanguageModel(
        languages,
        {w: n + i for i, w in enumerate(names[n:])},
        {g: i for i, g in enumerate(names[:n])},
        np.concatenate([relative_scores(table[:n]), relative_scores(table[n:])]),
    )


class TokenScores(dict):
    """Row numbers of tokens in ``table``, whose rows are worked out when a token is first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages) + 1), dtype=np.float32)

    def __missing__(self, token: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        words = words_of(token.lower())
        # The last column counts words, so that texts without letters are told from undecided ones.
        self.table[row, -1] = len(words)
        for word in words:
            self.table[row, :-1] += self.word_score(word)
        self[token] = row
        return row

    def word_score(self, word: str) -> np.ndarray | float:
        known = self.model.words.get(word)
        if known is not None:
            return self.model.scores[known]
        find = self.model.grams.get
        for n in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            rows = [r for r in map(find, grams_of(word, n)) if r is not None]
            if rows:
                return self.model.scores[rows].mean(axis=0)
        return 0.0


def language_scorer(model: LanguageModel) -> Callable[[list[str | None]], tuple[list[str], list[float]]]:
    """A function from texts to their languages and the probabilities of these."""
    state = {"rows": TokenScores(model)}

    def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
        found, sure = [], []
        for text in texts:
            if len(state["rows"]) > CACHED_TOKENS:
                state["rows"] = TokenScores(model)
            rows = state["rows"]
            tokens = text.split() if text else []
            places = np.fromiter(map(rows.__getitem__, tokens), dtype=np.int64, count=len(tokens))
            total = rows.table[places].sum(axis=0, dtype=np.float64)
            if not total[-1] or not model.languages:
                found.append(UNKNOWN)
                sure.append(0.0)
                continue
            best = int(total[:-1].argmax())
            found.append(model.languages[best])
            sure.append(1 / float(np.exp(np.maximum(total[:-1] - total[best], -700)).sum()))
        return found, sure

    return score


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language of each text, and its probability from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0 (digits, fractions and the like are no letters), and so does every text if the model has no
    languages. ``names`` must not be columns of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = language_scorer(shared.value)
        for batch in in_slices(batches):
            found, sure = score(batch.column(batch.schema.get_field_index(text)).to_pylist())
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return docs.mapInArrow(predict, schema)
