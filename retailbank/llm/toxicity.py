"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration.

A lexicon of insulting words and word beginnings is learnt from labelled
documents.  The features are the densities of its entries, how many of them
stand near a second-person pronoun, and the rates of capitals, punctuation
and words disguised with digits or symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import ALNUM, NOT_SPACE, letter_values, rolling, span_hashes, text_blocks, word_bounds
from retailbank.llm.labelled import held_out, training_rows
from retailbank.llm.stored import stored

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "euch", "ihr", "tu", "te", "toi", "ton", "ta", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros")
STEMS = (4, 5, 6)
NEAR = 5


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per word the hashes of the word and of its first 4, 5 and 6 bytes (0 where it is no longer than that)."""
    starts, ends, first = word_bounds(data, offsets, ALNUM)
    sums = rolling(letter_values()[data])
    terms = [span_hashes(sums, starts, ends)]
    for size in STEMS:
        stems = span_hashes(sums, starts, np.minimum(starts + size, ends)) + np.uint64(size)
        terms.append(np.where(ends - starts > size, stems, np.uint64(0)))
    return terms, first


def learn_lexicon(sample: DataFrame, max_terms: int = 20_000, least: int = 4) -> np.ndarray:
    """Sorted hashes of the terms that at least ``least`` toxic documents hold and clean ones hardly ever do."""

    def counted(batches):
        counts: dict[int, np.ndarray] = {}
        for rows, data, offsets in text_blocks(batches):
            terms, first = word_terms(data, offsets)
            for i, label in enumerate(rows["target"].to_pylist()):
                for term in np.unique(np.concatenate([x[first[i] : first[i + 1]] for x in terms])).tolist():
                    counts.setdefault(term, np.zeros(2, np.int64))[label] += 1
        if counts:
            sums = np.stack(list(counts.values()))
            yield pa.RecordBatch.from_pydict({"term": np.fromiter(counts, np.uint64, len(counts)).view(np.int64), "clean": sums[:, 0], "toxic": sums[:, 1]})

    terms = sample.mapInArrow(counted, "term long, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    found = terms.where("term <> 0").where((F.col("toxic") >= least) & (share >= 0.95)).orderBy(F.desc("toxic"), "term").limit(max_terms).toPandas()
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def dense_features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """One row of features per document of a block."""
    terms, first = word_terms(data, offsets)
    words = np.maximum(np.diff(first), 1)

    def per_doc(flags, bounds):
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def known(values, table):
        if not len(table):
            return np.zeros(len(values), bool)
        return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values

    hits = [known(x, lexicon) for x in terms]
    any_hit = np.logical_or.reduce(hits)
    you = np.flatnonzero(known(terms[0], pronouns))
    at = np.arange(len(any_hit))
    if len(you):
        after = np.searchsorted(you, at)
        gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - at), np.abs(at - you[np.maximum(after - 1, 0)]))
    else:
        gap = np.full(len(at), NEAR + 1)
    tokens, token_ends, token_first = word_bounds(data, offsets, NOT_SPACE)
    inner = np.concatenate([[0], np.cumsum(~ALNUM[data] | (data >= 48) & (data <= 57))])
    letter = np.concatenate([[0], np.cumsum(ALNUM[data] & ((data < 48) | (data > 57)))])
    body, tail = np.minimum(tokens + 1, token_ends), np.maximum(token_ends - 1, tokens)
    disguised = (tail > body) & (inner[np.maximum(tail, body)] - inner[body] > 0) & (letter[token_ends] - letter[tokens] >= 2)
    size = np.maximum(np.diff(offsets), 1)
    capitals = per_doc((data >= 65) & (data <= 90), offsets)
    marks = per_doc(~ALNUM[data] & NOT_SPACE[data], offsets)
    return np.stack(
        [per_doc(any_hit, first), 100 * per_doc(any_hit, first) / words]
        + [100 * per_doc(x, first) / words for x in (hits[0], np.logical_or.reduce(hits[1:]))]
        + [100 * per_doc(any_hit & (gap <= NEAR), first) / words, 100 * capitals / size, 100 * marks / size, 100 * per_doc(disguised, token_first) / np.maximum(np.diff(token_first), 1)],
        axis=1,
    ).astype(float)


class ToxicityModel:
    """Lexicon, boosted trees and the calibrating step function, fitted to labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 3):
        """Learn ``labels.toxic`` from at most ``max_rows`` documents that are not held out.

        Half of them give the lexicon, three tenths the trees and the rest
        the calibration.  Without both classes every document scores the
        smoothed share of toxic rows.
        """
        sample = stored(training_rows(docs, labels, "toxic", max_rows).repartition(6), "toxic-sample")
        counts = {(row["part"], row["target"]): row["count"] for row in sample.groupBy("part", "target").count().collect()}
        toxic, rows = sum(n for (_, label), n in counts.items() if label), sum(counts.values())
        self.share, self.trees, self.curve = (toxic + 1) / (rows + 2), None, None
        self.lexicon = learn_lexicon(sample.where("part < 5"))
        names = [name.encode() for name in SECOND_PERSON]
        data, ends = np.frombuffer(b"".join(names), np.uint8), np.cumsum([len(x) for x in names])
        self.pronouns = np.sort(span_hashes(rolling(letter_values()[data]), np.concatenate([[0], ends[:-1]]), ends))
        if all(any(counts.get((part, label)) for part in parts) for label in (0, 1) for parts in (range(5, 8), range(8, 10))):
            known = stored(self.features(sample), "toxic-features").select("target", "part", array_to_vector("features").alias("features"))
            self.trees = GBTClassifier(labelCol="target", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(known.where("part between 5 and 7"))
            self.curve = IsotonicRegression(labelCol="target", featuresCol="raw").fit(self._raw(known.where("part > 7")))

    def features(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``features`` in place of ``text``."""
        others = [f for f in docs.schema.fields if f.name not in ("text", "features")]
        lexicon, pronouns = self.lexicon, self.pronouns

        def measured(batches):
            for rows, data, offsets in text_blocks(batches):
                found = dense_features(data, offsets, lexicon, pronouns)
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.RecordBatch.from_pydict({f.name: rows[f.name] for f in others} | {"features": lists})

        return docs.select(*(f.name for f in others), "text").mapInArrow(measured, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "features array<double>")

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("rawPrediction")[1]).drop("prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every document; a null text is scored as an empty one."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.share).alias("score"))
        rows = self.features(docs.select("doc_id", "text")).withColumn("features", array_to_vector("features"))
        # the steps of the calibration tie many documents; a trace of the raw value keeps their order
        order = 1 / (1 + F.exp(-F.col("raw")))
        return self.curve.transform(self._raw(rows)).select("doc_id", (0.98 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.02 * order).alias("score"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score of every row of the ``documents`` table; 0.5 and more counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = ToxicityModel(docs, spark.read.parquet(f"{folder}/labels.parquet")).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
