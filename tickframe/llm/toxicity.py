"""Toxicity scores from a weighted lexicon.

A text is folded first: lower case, look-alike letters and digit substitutions
back to plain letters, anything else to spaces. An Aho-Corasick automaton then
finds all lexicon terms in one pass. Terms inside exception phrases don't count.
The sum of weights is taken per word, so that length alone does not make a text
toxic, and mapped to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tickframe.llm.common import append_columns, held
from tickframe.llm.training import fit_logistic
from tickframe.session import ship_package

# Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = dict(zip("аеорсухікмтвнѕјαεορυικντ", "aeopcyxikmtbhsjaeopuikvt"))
# Digits and signs written in place of letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES)

# Phrases in which an insulting word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "pathetic fallacy")

# Words added to a text's length, so that a single term in a short text does not decide alone.
LENGTH_PRIOR = 20

GAP = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Folded words of a text, each with a space before it, and one at the end."""
    return " " + GAP.sub(" ", text.lower().translate(FOLDED)).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the line from weight per word to log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """Automaton of terms, which match at word starts, and of whole exception phrases."""
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 2, None))
        found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the lexicon terms per word of the text."""
    folded = fold(text)
    hits, excused = {}, []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        if weight is None:
            excused.append((end - length, end))
        else:
            start = end - length + 1
            hits[start] = max(weight, hits.get(start, 0.0))
    total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in excused))
    return 100 * total / (folded.count(" ") - 1 + LENGTH_PRIOR)


def learn_lexicon(sample: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, evidence: float = 30.0, purity: float = 1.5,
                  terms: int = 2_000) -> Lexicon:
    """Lexicon of ``sample(text, label)``.

    A term is a word or a word's first four to ten letters. It enters when toxic
    texts hold it more often than the others: the log-likelihood ratio must
    reach ``evidence`` and the log-odds ``purity``. Equal texts count once. At most
    ``terms`` of the strongest ones are kept.
    """
    ship_package(sample.sparkSession)
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    schema = StructType([StructField("term", StringType()), StructField("toxic", LongType()), StructField("clean", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(fold(text).split())
                counts[label > 0].update({w[:n] for w in words if len(w) > 3 for n in range(4, min(len(w), 10) + 1)} | {"*"})
            terms_seen = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(terms_seen, pa.string()), pa.array([counts[1][t] for t in terms_seen], pa.int64()),
                                              pa.array([counts[0][t] for t in terms_seen], pa.int64())], names=schema.names)

    counted = sample.mapInArrow(count, schema).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = sample.agg(F.sum(F.when(F.col("label") > 0, 1).otherwise(0)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return Lexicon({}, tuple(exceptions), 1.0, -3.0)
    seen, base = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    share = lambda part, expected: F.when(part > 0, part * F.log(part / (seen * expected))).otherwise(0.0)
    ratio = 2 * (share(F.col("toxic"), base) + share(F.col("clean"), 1 - base))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = (counted.where("term != '*'").withColumn("ratio", ratio).withColumn("odds", odds)
            .where((F.col("ratio") >= evidence) & (F.col("odds") >= purity))
            .orderBy(F.desc("ratio"), F.desc(F.length("term")), "term").limit(terms).collect())
    weights: dict[str, float] = {}
    for r in rows:  # strongest first, and of equally strong ones the longest
        term, odds = r["term"], r["odds"]
        prefixes = [weights.get(term[:n], -1.0) for n in range(4, len(term))]
        longer = [w for t, w in weights.items() if t.startswith(term)]
        if max(prefixes, default=-1.0) < odds - 0.3 and not any(abs(w - odds) < 0.3 for w in longer):
            weights[term] = odds
    lexicon = Lexicon(weights, tuple(exceptions))
    scored = append_columns(sample, ["text"], [StructField("density", DoubleType())], lambda: _densities(lexicon))
    pairs = np.array(scored.select("density", "label").collect(), dtype=float)  # as many rows as the sample
    return Lexicon(weights, tuple(exceptions), *fit_logistic(pairs[:, 0], pairs[:, 1]))


def _densities(lexicon: Lexicon):
    automaton = held(("lexicon", *lexicon.weights.items(), *lexicon.exceptions), lexicon.automaton)
    return lambda texts: [pa.array([density(t, automaton) if t else 0.0 for t in texts.to_pylist()], pa.float64())]


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; a NULL text counts as empty, which has no hits."""
    scored = append_columns(docs, [text], [StructField(score, DoubleType())], lambda: _densities(lexicon))
    return scored.withColumn(score, 1 / (1 + F.exp(-(F.col(score) * lexicon.slope + lexicon.intercept))))
