"""Toxicity by weak supervision.

Many voters look at a text: words of a fixed lexicon, word stems found to go
with toxicity in a bounded labelled sample, and patterns.  A generative label
model estimates how often each voter fires on toxic and on clean texts, and how
voters depend on each other, from their votes and the sample's noisy labels.
Its posterior labels train a linear classifier on the votes and on how dense
they are, which then scores every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import Words, read_table, text_bytes, whole_text

#: Labelled documents that the models are fitted on, chosen by a hash of their id.
FIT_ROWS = 6_000
#: A term is a word or its first 4, 6 or 8 bytes, known by 22 bits of its hash.
STEM_BYTES = (4, 6, 8)
TERM_BITS = 22
#: Stems are found if they occur in so many toxic texts, at least so often among all, with so large a likelihood ratio.
STEM_TEXTS, STEM_SHARE, STEM_RATIO, MOST_STEMS = 5, 0.4, 20.0, 300
#: Insults and contempt in English, German, French and Spanish; each word votes on its own.
LEXICON = """
arse asshole bastard bitch bullshit clown coward cretin crap creep degenerate despicable disgusting dumb dumbass
fool freak fuck fucking garbage hideous idiot idiotic imbecile jerk kill liar loathsome loser lunatic moron moronic
nasty parasite pathetic pig psycho pervert rat repulsive retard scum shit shut sick slut stupid subhuman suck sucks
thug trash twat ugly useless vermin vile weirdo whore worthless wretched
abschaum arschloch dumm dummkopf ekelhaft erbärmlich hurensohn missgeburt penner scheisse scheiße trottel versager wertlos widerlich
abruti connard crétin débile dégoûtant imbécile merde minable ordure pathétique putain salaud stupide
asqueroso basura estúpido gilipollas idiota imbécil inútil mierda patético payaso puta
""".split()
#: What else votes: mostly capitals, runs of "!", masked letters, and how many words of a text, and what share, are insults.
HITS, SHARES = (1, 2, 3, 5), (0.003, 0.01, 0.02, 0.05)
PATTERNS = 3 + len(HITS) + len(SHARES)


def _letters() -> Words:
    """Words as runs of ASCII letters and non-ASCII characters, with A-Z folded."""
    inside = np.arange(256) >= 0x80
    inside[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    return Words(inside, fold_case=True)


WORDS = _letters()


def terms(text: np.ndarray) -> np.ndarray:
    """The terms of each word of a text: a column for each word, a row for each length."""
    starts, ends = WORDS.spans(text)
    found = [WORDS.hashes(text, starts, ends)]
    found += [np.where(ends - starts > size, WORDS.hashes(text, starts, np.minimum(starts + size, ends)), found[0]) for size in STEM_BYTES]
    return (np.array(found) >> np.uint64(64 - TERM_BITS)).astype(np.int32)


LEXICON_TERMS = np.unique(terms(np.frombuffer(" ".join(LEXICON).encode(), np.uint8))[0])


def find_stems(counts: np.ndarray, found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that go with toxicity; `found` holds the distinct terms of each text in turn, `counts` how many it has."""
    seen = np.bincount(found, minlength=1 << TERM_BITS)
    bad = np.bincount(found[np.repeat(toxic == 1, counts)], minlength=1 << TERM_BITS)
    term = np.flatnonzero((bad >= STEM_TEXTS) & (bad >= STEM_SHARE * seen))
    base, bad, seen = toxic.mean(), bad[term], seen[term]
    good = seen - bad
    ratio = 2 * (bad * np.log(bad / (seen * base)) + good * np.log(np.maximum(good, 1e-9) / (seen * (1 - base))))
    best = np.argsort(-ratio, kind="stable")[:MOST_STEMS]
    return term[best[ratio[best] >= STEM_RATIO]]


class Voters:
    """The votes of a text: one for each lexicon word and stem, then the patterns."""

    def __init__(self, stems: np.ndarray):
        self.terms = np.union1d(LEXICON_TERMS, stems)
        self.number = None

    def __getstate__(self):
        return {"terms": self.terms, "number": None}

    def vote(self, text: np.ndarray) -> np.ndarray:
        if self.number is None:
            self.number = np.full(1 << TERM_BITS, -1, np.int16)
            self.number[self.terms] = np.arange(len(self.terms))
        voters = self.number[terms(text)]
        hits = np.count_nonzero((voters >= 0).any(axis=0))
        fired = np.zeros(len(self.terms) + PATTERNS, bool)
        fired[voters[voters >= 0]] = True
        capitals = np.count_nonzero((text >= ord("A")) & (text <= ord("Z")))
        small = np.count_nonzero((text >= ord("a")) & (text <= ord("z")))
        bangs = text == ord("!")
        masks = (text == ord("*")) | (text == ord("#"))
        looks = [capitals > small, np.count_nonzero(bangs[1:] & bangs[:-1]) > 2, np.count_nonzero(masks[1:] & masks[:-1]) > 2]
        fired[-PATTERNS:] = [*looks, *[hits >= least for least in HITS], *[hits > share * voters.shape[1] for share in SHARES]]
        return fired


def fit_label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability that each row is toxic, by expectation-maximisation.

    `fired` has a row for each text and a column for each voter; `labels` holds
    1, 0 or NaN where there is none, and counts as one more voter that can err.
    Each voter fires with its own probability in either class.  Voters that
    fire together more often than their class explains share their weight.
    """
    given = ~np.isnan(labels)
    posterior = np.where(given, 0.1 + 0.8 * np.nan_to_num(labels), np.clip(fired[:, :-PATTERNS].any(axis=1), 0.1, 0.9))
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic = (posterior @ fired + 0.5 * toxic / len(fired)) / (toxic + toxic / len(fired))
        on_clean = ((1 - posterior) @ fired + 0.5 * clean / len(fired)) / (clean + clean / len(fired))
        rest = fired - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest**2).sum(axis=0) + 1)
        shared = np.abs(rest.T @ rest / np.outer(spread, spread))
        weight = 1 / np.maximum(1, np.where(shared > 0.2, shared, 0).sum(axis=1))
        odds = np.log(toxic / clean) + fired @ (weight * np.log(on_toxic / on_clean)) + (1 - fired) @ (weight * np.log((1 - on_toxic) / (1 - on_clean)))
        if given.any():
            marked = np.nan_to_num(labels)
            hit = np.clip((posterior * marked)[given].sum() / posterior[given].sum(), 0.5, 0.98)
            alarm = np.clip(((1 - posterior) * marked)[given].sum() / (1 - posterior)[given].sum(), 0.005, 0.5)
            odds += np.where(given, np.where(marked == 1, np.log(hit / alarm), np.log((1 - hit) / (1 - alarm))), 0)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_classifier(fired: np.ndarray, target: np.ndarray, rounds: int = 500, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the offset last, of a logistic regression with soft targets, by accelerated gradient steps."""
    rows = np.column_stack([fired, np.ones(len(fired))])
    step = 4 / np.linalg.norm(rows.T @ rows / len(rows), 2)
    weights = ahead = np.zeros(rows.shape[1])
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - target
        weights, last = ahead - step * (rows.T @ error / len(rows) + penalty * ahead), weights
        ahead = weights + i / (i + 3) * (weights - last)
    return weights


class Scorer(NamedTuple):
    voters: Voters
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; empty and null texts have no votes."""
        odds = [self.weights[:-1][self.voters.vote(text)].sum() + self.weights[-1] for text in text_bytes(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))


def held_out() -> Column:
    """A fifth of the documents, by id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit both models on at most FIT_ROWS labelled documents that are not held out.

    Labels that are null or have no document are ignored; without any label the
    voters alone teach the label model, on as many unlabelled documents.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        return rows.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)

    sample = chosen(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))).checkpoint()
    if sample.isEmpty():
        sample = chosen(docs.select("doc_id").distinct()).select("doc_id", F.lit(None).cast("double").alias("toxic"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([np.unique(terms(text)) for text in text_bytes(batch.column(1))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["toxic", "terms"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    table = texts.mapInArrow(describe, "toxic double, terms array<int>").toArrow()
    toxic, found = table["toxic"].to_numpy().astype(float), table["terms"].combine_chunks()
    known = bool(len(toxic)) and 0 < np.nanmean(np.append(toxic, 0)) and not np.isnan(toxic).any()
    voters = Voters(find_stems(np.diff(found.offsets.to_numpy()), found.flatten().to_numpy(), toxic) if known else np.empty(0, np.int64))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = pa.array([np.flatnonzero(voters.vote(text)).astype(np.int32) for text in text_bytes(batch.column(1))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), fired], names=["toxic", "votes"])

    table = texts.mapInArrow(vote, "toxic double, votes array<int>").toArrow()
    fired = np.zeros((len(table), len(voters.terms) + PATTERNS))
    if not len(table):
        return Scorer(voters, np.append(np.zeros(fired.shape[1]), -3.0))
    votes = table["votes"].combine_chunks()
    fired[np.repeat(np.arange(len(table)), np.diff(votes.offsets.to_numpy())), votes.flatten().to_numpy()] = 1
    return Scorer(voters, fit_classifier(fired, fit_label_model(fired, table["toxic"].to_numpy().astype(float))))


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each row of `docs`: doc_id, held_out, score and predicted (1 from a score of 0.5)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer.score(batch.column(1)))], names=["doc_id", "score"])

    scored = docs.select("doc_id", whole_text()).mapInArrow(apply, "doc_id bigint, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Remove the documents that score 0.5 or more; the others keep all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer.score(batch.column(place)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, fit(docs, read_table(spark, folder, "labels")))
