"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause: one for insults, one for threats,
one for targets, one for negation and one for reported speech.  Composed, they
are one automaton that adds up what a clause says: an insult weighs more next to
a target, and less when negated or when the clause reports somebody's words.  A
document's score comes from its clauses, never from isolated words alone.

The grammar knows general English word lists.  Labelled documents teach it
further insults of any language (words that toxic documents use and others
hardly ever do), and how clause weights map to a probability.

Defined cases: a null text counts as empty; a text in which no clause matches
gets the probability learnt for such texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.llm.common import labelled_sample

INSULTS = """idiot idiots moron morons stupid dumb fool fools loser losers scum trash garbage clown clowns
pathetic worthless disgusting ugly filthy vermin coward cowards liar liars imbecile jerk bastard""".split()
THREATS = """kill hurt destroy beat burn shoot stab strangle smash punish hang""".split()
TARGETS = """you your yours he him his she her they them their these those people everyone""".split()
NEGATIONS = """not never no nobody isn't aren't wasn't don't doesn't won't cannot can't""".split()
REPORTS = """said says wrote writes quoted claimed claims called reported alleged shouted""".split()

# An elided article or pronoun, as in l'homme, is a token of its own.
TOKEN = re.compile(r"(?:[cdjlmnst]|qu)'(?=[^\W\d_])|[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")


class Transducer(NamedTuple):
    """Arcs (state, symbol) -> (next state, weight); other symbols leave the state.

    The weight of an arc is a factor on what its symbol carries; the final
    weight of a state is a factor on the whole clause.
    """

    arcs: dict[tuple[int, str], tuple[int, float]]
    final: dict[int, float]


GRAMMAR = [
    Transducer({(0, "insult"): (1, 1.0), (1, "insult"): (1, 1.0)}, {}),
    Transducer({(0, "threat"): (1, 0.5), (1, "threat"): (1, 0.5)}, {}),
    Transducer({(0, "target"): (1, 1.0), (1, "threat"): (1, 2.0)}, {0: 0.3, 1: 1.25}),
    Transducer({(0, "negation"): (1, 1.0), (1, "insult"): (0, 0.15), (1, "threat"): (0, 0.1)}, {}),
    Transducer({(0, "report"): (1, 1.0)}, {1: 0.6}),
]
SYMBOLS = ("insult", "threat", "target", "negation", "report")


def compose(parts: list[Transducer]) -> Transducer:
    """One automaton that runs all parts side by side and multiplies their weights."""
    states = list(product((0, 1), repeat=len(parts)))
    number = {s: i for i, s in enumerate(states)}
    arcs, final = {}, {}
    for state in states:
        final[number[state]] = float(np.prod([p.final.get(q, 1.0) for p, q in zip(parts, state)]))
        for symbol in SYMBOLS:
            steps = [p.arcs.get((q, symbol), (q, 1.0)) for p, q in zip(parts, state)]
            arcs[number[state], symbol] = (number[tuple(q for q, _ in steps)],
                                           float(np.prod([w for _, w in steps])))
    return Transducer(arcs, final)


class ToxicityModel(NamedTuple):
    """Word -> (symbol, weight), and the logistic map of clause weights to a probability."""

    lexicon: dict[str, tuple[str, float]]
    weights: np.ndarray

    def clauses(self, text: str | None, grammar: Transducer) -> list[float]:
        """Weights of the clauses that hold an insult or a threat."""
        tokens = TOKEN.findall((text or "").lower().replace("\u2019", "'"))
        if not any(self.lexicon[w][1] for w in self.lexicon.keys() & set(tokens)):
            return []
        found, state, total = [], 0, 0.0
        for token in [*tokens, "\n"]:
            if token in CLAUSE_ENDS:
                if total:
                    found.append(total * grammar.final[state])
                state, total = 0, 0.0
            elif known := self.lexicon.get(token):
                symbol, weight = known
                state, factor = grammar.arcs[state, symbol]
                total += weight * factor
        return found

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """One row per text: 1, the strongest clause, and all clauses together (damped)."""
        grammar = compose(GRAMMAR)
        found = [self.clauses(t, grammar) for t in texts]
        return np.array([[1.0, max(c, default=0.0), np.log1p(sum(c))] for c in found]).reshape(-1, 3)

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights, -30, 30)))


def _learnt_insults(sample: DataFrame, min_texts: int, min_odds: float) -> dict[str, float]:
    """Words of at least ``min_texts`` toxic texts of the bounded sample that are far rarer in the others."""
    words = sample.select("label", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    totals = sample.agg(F.sum("label").alias("bad"), F.count("label").alias("all")).first()
    bad, rest = totals["bad"] or 0, totals["all"] - (totals["bad"] or 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (rest + 1))
    rows = (
        words.groupBy("word").agg(F.sum("label").alias("bad"), F.count("label").alias("n"))
        .where(F.col("bad") >= min_texts).withColumn("odds", odds).where(F.col("odds") >= min_odds).collect()
    )
    return {r["word"]: float(r["odds"]) for r in rows}


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, decay: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, x.T @ (p - y) + decay * weights)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                   max_rows: int = 10_000, min_texts: int = 5, min_odds: float = 4.0) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", folds, fold, max_rows).checkpoint()
    lexicon = {w: (symbol, weight) for symbol, words, weight in (
        ("report", REPORTS, 0.0), ("negation", NEGATIONS, 0.0), ("target", TARGETS, 0.0),
        ("threat", THREATS, 1.0), ("insult", INSULTS, 1.0)) for w in words}
    for word, odds in _learnt_insults(sample, min_texts, min_odds).items():
        lexicon[word] = ("insult", min(2.0, odds / 4))
    model = ToxicityModel(lexicon, np.zeros(3))
    evidence = F.pandas_udf(lambda t: pd.Series(list(model.evidence(t))), "array<double>")
    rows = sample.select("doc_id", "label", evidence("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), np.float64).reshape(-1, 3)
    return model._replace(weights=_logistic(x, rows["label"].to_numpy(np.float64)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``: the probability that a document is toxic."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch))

    return docs.withColumn("toxicity", score("text"))
