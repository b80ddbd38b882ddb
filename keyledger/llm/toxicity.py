"""Toxicity scores by weak supervision.

Many weak voters look at a text: stated insult lists and patterns, and terms
(words and beginnings of words) found to go with toxic texts in a bounded
sample. A generative label model estimates how often each voter fires on
toxic and on clean texts, and how far voters repeat each other, and turns
their votes into a posterior label for each text. A linear classifier over
terms is trained on these posteriors; it scores every whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table, small_batches

# Insults in English, German, French and Spanish, lower case.
INSULTS = {
    "en": "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb jerk imbecile bastard",
    "de": "idiot dummkopf trottel arschloch versager abschaum wertlos widerlich",
    "fr": "idiot imbécile crétin connard abruti minable ordure débile",
    "es": "idiota imbécil estúpido basura inútil asqueroso patético payaso",
}
PATTERNS = (
    r"\b(?:you|you're|your|du|tu|usted)\b.{0,20}\b(?:%s)\b" % "|".join(sorted({w for ws in INSULTS.values() for w in ws.split()})),
    r"\b(?:hate|kill|shut up|get lost|halt die klappe|ta gueule|cállate)\b",
)

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)  # letters of a word's beginning that make a term of their own
BUCKETS = 1 << 22  # terms are known by their hash
MAX_SAMPLE_ROWS = 12_000
MAX_VOTERS = 200
MAX_FEATURES = 4_096
SURE = 16.0  # least log-likelihood ratio (G statistic) of a term that votes


def term_ids(word: str) -> tuple[int, ...]:
    """Hashed terms of a lower-case word: the word itself and its beginnings."""
    starts = [word[:n] + "*" for n in PREFIXES if len(word) > n]
    return tuple(zlib.crc32(t.encode()) % BUCKETS for t in (word, *starts))


def text_terms(text: str) -> np.ndarray:
    ids = {i for w in set(WORD.findall(text.lower())) for i in term_ids(w)}
    return np.fromiter(ids, np.int32, len(ids))


def association(with_term: np.ndarray, toxic_with: np.ndarray, n: float, toxic: float) -> np.ndarray:
    """Signed G statistic of each term with the toxic label; positive if they go together."""
    def part(a, rows, cols):
        return a * np.log(np.maximum(a, 1e-12) * n / np.maximum(rows * cols, 1e-12))

    a, b = toxic_with, with_term - toxic_with
    c, d = toxic - a, n - toxic - b
    g = 2 * (part(a, with_term, toxic) + part(b, with_term, n - toxic)
             + part(c, n - with_term, toxic) + part(d, n - with_term, n - toxic))
    return np.where(a * n >= with_term * toxic, g, -g)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, label_error: float = 0.02, belief: float = 50.0,
                     rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from an ``(n texts, m voters)`` table of 0/1 votes.

    A silent voter abstains: an insult of one language says nothing by its
    absence from a text in another. That no voter fires at all is itself a vote.
    The given labels are one more voter, which never abstains; they also start
    the estimate. How often they are wrong in toxic and in clean texts is
    estimated too, beginning from ``label_error`` with the weight of
    ``belief`` texts.
    Expectation maximisation over two hidden classes. A voter counts less the
    more its errors go along with those of other voters: its log-odds are
    divided by one plus its correlations with them within the classes.
    """
    given, n = labels.astype(np.float32), len(labels)
    p = given
    votes = np.column_stack([votes, votes.sum(1) == 0]).astype(np.float32)
    for _ in range(rounds):
        toxic, clean = p.sum(dtype=float), (1 - p).sum(dtype=float)
        prior = (toxic + 1) / (n + 2)
        named = (given @ p + belief * (1 - label_error)) / (toxic + belief)
        misnamed = (given @ (1 - p) + belief * label_error) / (clean + belief)
        hit = (votes.T @ p + 0.5) / (toxic + 1)
        false = (votes.T @ (1 - p) + 0.05) / (clean + 1)
        rest = votes - np.outer(p, hit) - np.outer(1 - p, false)
        sd = np.sqrt((rest**2).mean(0)) + 1e-9
        together = np.maximum((rest.T @ rest) / n / np.outer(sd, sd), 0)
        trust = 1 / np.maximum(together.sum(1), 1)
        said = np.where(labels, np.log(named / misnamed), np.log((1 - named) / (1 - misnamed)))
        odds = np.log(prior / (1 - prior)) + said + votes @ (trust * np.log(hit / false))
        p = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return p


def fit_linear(rows: np.ndarray, cols: np.ndarray, n: int, m: int, target: np.ndarray,
               steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features (``rows``, ``cols``) with soft targets, by Adam."""
    w = np.zeros(m + 1)
    mean, square = np.zeros(m + 1), np.zeros(m + 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[cols], n) + w[m], -30, 30)))
        slope = np.append(np.bincount(cols, (p - target)[rows], m) / n + penalty * w[:m], (p - target).mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:m], float(w[m])


def stated_terms() -> list[int]:
    return sorted({term_ids(w)[0] for ws in INSULTS.values() for w in ws.split()})


FOUND = [re.compile(p) for p in PATTERNS]


def pattern_votes(text: str) -> list[int]:
    """Which patterns occur in the text."""
    return [k for k, found in enumerate(FOUND) if found.search(text.lower())]


Model = tuple[dict[int, float], float]


def train(terms: list[np.ndarray], patterns: list[list[int]], toxic: np.ndarray) -> Model:
    """Weights of terms and the intercept, from the terms, pattern votes and labels of some texts.

    Without any toxic text, the stated insults alone decide.
    """
    stated, n = np.array(stated_terms()), len(terms)
    prior = dict.fromkeys(stated.tolist(), 4.0)  # insults that the sample never shows keep a stated weight
    if not toxic.any() or toxic.all():
        return prior, -3.0
    texts_with = np.zeros(BUCKETS, np.int32)
    for t in terms:
        texts_with[t] += 1
    least = np.full(BUCKETS, 2, np.int32)  # a term of one text proves nothing
    least[stated] = 1
    known = np.flatnonzero(texts_with >= least)
    number = np.full(BUCKETS, -1, np.int32)
    number[known] = np.arange(len(known))
    terms = [t[t >= 0] for t in (number[t] for t in terms)]
    shown = np.flatnonzero(np.isin(known, stated))

    def scored(label: np.ndarray) -> np.ndarray:
        toxic_with = np.zeros(len(known))
        for t, x in zip(terms, label.tolist(), strict=True):
            toxic_with[t] += x
        return association(texts_with[known].astype(float), toxic_with, n, label.sum(dtype=float))

    def matrix(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.full(len(known), -1, np.int32)
        at[chosen] = np.arange(len(chosen))
        kept = [t[t >= 0] for t in (at[t] for t in terms)]
        return np.repeat(np.arange(n), [len(k) for k in kept]), np.concatenate(kept)

    g = scored(toxic)
    mined = np.argsort(-g)[:MAX_VOTERS]
    voters = np.union1d(mined[g[mined] >= SURE], shown)
    votes = np.zeros((n, len(voters) + len(PATTERNS)), np.float32)
    votes[matrix(voters)] = 1
    for i, fired in enumerate(patterns):
        votes[i, [len(voters) + k for k in fired]] = 1
    posterior = posterior_labels(votes, toxic)

    g = np.abs(scored(posterior))
    features = np.union1d(np.argsort(-g)[:MAX_FEATURES], shown)
    features = features[(g[features] >= SURE / 2) | np.isin(features, shown)]
    rows, cols = matrix(features)
    weights, intercept = fit_linear(rows, cols, n, len(features), posterior)
    return prior | dict(zip(known[features].tolist(), weights.tolist(), strict=True)), intercept


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = MAX_SAMPLE_ROWS) -> Model:
    """Train on the ``max_rows`` labelled texts with the smallest hashes of their ids.

    Texts become numbers of terms where they are; only these meet in the one
    task that trains.
    """
    sample = labelled.where(F.col(label_col).isNotNull()).select(
        F.xxhash64(id_col).alias("place"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        (F.col(label_col).cast("double") > 0.5).alias("label"))
    kind = sample.schema["id"].dataType.simpleString()

    def termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            texts = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array([text_terms(t) for t in texts], pa.list_(pa.int32())),
                 pa.array([pattern_votes(t) for t in texts], pa.list_(pa.int32()))], names=["place", "id", "label", "terms", "patterns"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, patterns, labels = [], [], []
        for b in batches:
            terms += [t.values.to_numpy() for t in b.column(1)]
            patterns += b.column(2).to_pylist()
            labels += b.column(0).to_pylist()
        weights, intercept = train(terms, patterns, np.array(labels, bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *weights], pa.int64()), pa.array([intercept, *weights.values()], pa.float64())],
            names=["term", "weight"])

    chosen = sample.mapInArrow(termed, f"place long, id {kind}, label boolean, terms array<int>, patterns array<int>").orderBy(
        "place", "id").limit(max_rows)
    model = {r["term"]: r["weight"] for r in chosen.select("label", "terms", "patterns").repartition(1)
             .mapInArrow(trained, "term long, weight double").collect()}
    intercept = model.pop(-1, None)
    return (model, intercept) if intercept is not None else train([], [], np.zeros(0, bool))


class Scorer:
    """Scores texts with a trained model, remembering which words have a weight."""

    def __init__(self, model: Model):
        self.weights, self.intercept = model
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        sums, known, weights = [], self.known, self.weights
        for text in texts:
            found: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= 500_000:
                        known.clear()
                    ids = known[word] = tuple(i for i in term_ids(word) if i in weights)
                if ids:
                    found.update(ids)
            sums.append(self.intercept + sum(weights[i] for i in found))
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id, score`` for every row: the probability that the whole text is toxic.

    A null or empty text has no terms and gets the intercept's score.
    Repeated rows give repeated results; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in small_batches(batches, 1):
            p = scorer(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(scored, f"`{id_col}` {id_type}, score double")


def keep_below(docs: DataFrame, model: Model, threshold: float,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(scorer(batch.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def held_out(id_col: str | Column = "doc_id") -> Column:
    """A fixed quarter of the ids, kept out of all training."""
    text = (F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_SAMPLE_ROWS) -> Model:
    """A model from the labelled documents that are not held out."""
    rows = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)  # so few that they may be broadcast
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows=max_rows)


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity score, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score(docs, train_on_labels(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
