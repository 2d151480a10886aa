"""Toxicity of documents by a weighted grammar over clauses.

Small finite-state transducers read the classes of a clause's words one by one,
rewrite some of them and give each a weight.  One finds threats, which need a
violent verb aimed at a person (``kill you``, but not ``you kill time``); one
marks what follows a target (``you``); one turns round what follows a negation
(``not an idiot``); one discounts reported speech (``he said: fool``).  They are
composed into a single table, whose weight says how much an abusive word counts
where it stands.  A document's evidence for a word stem is the sum over its
clauses.

The insults themselves, how much evidence each needs and how sure it makes us
are learned from labelled documents.  Stems rather than words are learned, as
many languages inflect their insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table, is_held_out

#: Word classes in English, German, Spanish and French.  Verbs of violence are stems.
NEGATIONS = "not never no nicht nie kein keine nunca jamás pas jamais".split()
REPORTS = "said says wrote called quoted sagte schrieb dijo escribió dit écrit".split()
SUBJECTS = "your he she they du ihr tú usted ellos ils elles".split()
PERSONS = "you him her them everyone sie ihn ihnen ustedes vous toi eux".split()
OBJECTS = "dich dir euch te os".split()  # stand before or after their verb
BYSTANDERS = "for with without before after für mit ohne por con sin pour avec sans".split()
VIOLENCE = tuple("kill murder hurt destroy beat strangl töte ermord schlag verprügel matar asesin "
                 "golpe tuer frapper assassin".split())
THREAT = "(threat)"  # stands for any threat against a person; no word begins like it

CLASSES = {word: name for name, words in {
    "negation": NEGATIONS, "report": REPORTS, "subject": SUBJECTS, "person": PERSONS,
    "object": OBJECTS, "bystander": BYSTANDERS}.items() for word in words}
#: "between" is any word between a violent verb and its possible object.
ALPHABET = (*dict.fromkeys(CLASSES.values()), "violence", "between", "threat", "other")

NEGATION_REACH = 3  # words after a negation that it turns round
VERB_REACH = 2  # words between a violent verb and the person after it
OBJECT_REACH = 4  # words between an object and the violent verb after it
NEGATED, REPORTED, TARGETED, PLAIN = 0.25, 0.5, 1.5, 1.0

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[^.,;:!?\n]+")
STEM_LENGTHS = range(4, 11)
NEEDED = (1.0, 2.0, 3.0)  # evidence that a pattern may ask for
#: Log-likelihood that a pattern must reach over all toxic texts, or over those
#: that no other pattern explains.
LEAST_GAIN, LEAST_NEW_GAIN = 12.0, 6.0
LEAST_SHARE = 0.7  # of texts with a pattern that are toxic
SAMPLE_ROWS = 4_000


class Pattern(NamedTuple):
    """A stem (``$`` ends a whole word), the evidence it needs, and what it then proves."""

    stem: str
    needed: float
    chance: float


class Transducer(NamedTuple):
    """Moves from (state, class read) to (next state, class written, weight)."""

    start: Hashable
    moves: dict[tuple[Hashable, str], tuple[Hashable, str, float]]


def threat_transducer() -> Transducer:
    """Writes ``threat`` where a violent verb and the person it is aimed at have both been read."""
    moves = {}
    states = ["calm", *(("verb", k) for k in range(VERB_REACH + 1)),
              *(("object", k) for k in range(OBJECT_REACH + 1))]
    for state in states:
        kind, left = ("calm", 0) if state == "calm" else state
        waits = (kind, left - 1) if left else "calm"
        for read in ALPHABET:
            moves[state, read] = (waits if kind == "object" else "calm"), read, PLAIN
        moves[state, "object"] = ("object", OBJECT_REACH), "object", PLAIN
        moves[state, "violence"] = ("verb", VERB_REACH), "violence", PLAIN
        if kind == "verb":
            moves[state, "other"] = waits, "between", PLAIN
            moves[state, "person"] = moves[state, "object"] = "calm", "threat", PLAIN
        elif kind == "object":
            moves[state, "violence"] = "calm", "threat", PLAIN
    return Transducer("calm", moves)


def target_transducer() -> Transducer:
    """Gives more weight to what is said once a person has been named."""
    moves = {}
    for read in ALPHABET:
        names = read in ("subject", "person", "object", "threat")
        moves["nobody", read] = ("somebody" if names else "nobody"), read, PLAIN
        moves["somebody", read] = "somebody", read, PLAIN if read == "threat" else TARGETED
    return Transducer("nobody", moves)


def negation_transducer() -> Transducer:
    """Takes weight from the words after a negation; a verb and its object count as one word."""
    moves = {}
    for left in range(NEGATION_REACH + 1):
        for read in ALPHABET:
            after = left if read in ("violence", "between") else max(0, left - 1)
            moves[left, read] = after, read, NEGATED if left else PLAIN
        moves[left, "negation"] = NEGATION_REACH, "negation", NEGATED
    return Transducer(0, moves)


def report_transducer() -> Transducer:
    """Takes weight from what somebody is said to have said."""
    moves = {}
    for read in ALPHABET:
        moves["own", read] = "own", read, PLAIN
        moves["reported", read] = "reported", read, REPORTED
    moves["own", "report"] = moves["reported", "report"]
    return Transducer("own", moves)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with all that ``first`` writes."""
    start = (first.start, second.start)
    moves, reached, left = {}, {start}, [start]
    while left:
        one, other = left.pop()
        for read in ALPHABET:
            one_next, between, weight = first.moves[one, read]
            other_next, written, factor = second.moves[other, between]
            after = (one_next, other_next)
            moves[(one, other), read] = after, written, weight * factor
            if after not in reached:
                reached.add(after)
                left.append(after)
    return Transducer(start, moves)


#: Threats come first, so that the others see them as one thing.
PARTS = (threat_transducer(), target_transducer(), negation_transducer(), report_transducer())
GRAMMAR = reduce(compose, PARTS)


def word_class(word: str) -> str:
    """The class of a lower-cased word."""
    return CLASSES.get(word) or ("violence" if word.startswith(VIOLENCE) else "other")


def weighted_words(clause: str) -> Iterator[tuple[str, float]]:
    """Each word of a lower-cased clause with the weight that the grammar gives it."""
    state, moves = GRAMMAR
    for word in WORD.findall(clause):
        state, written, weight = moves[state, word_class(word)]
        yield word, weight
        if written == "threat":
            yield THREAT, weight


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + "$"]


def _evidence(text: str, known: set[str] | None = None) -> dict[str, float]:
    """Summed weight of every stem, at most once a clause; only ``known`` ones if given."""
    total: dict[str, float] = defaultdict(float)
    for clause in CLAUSE.findall(text.lower()):
        best: dict[str, float] = {}
        for word, weight in weighted_words(clause):
            for stem in _stems(word):
                if (known is None or stem in known) and weight > best.get(stem, 0):
                    best[stem] = weight
        for stem, weight in best.items():
            total[stem] += weight
    return total


def _without_copies(texts: list[str]) -> list[str]:
    """One text of each set of near copies, found by shared smallest shingle hashes."""
    seen, kept = set(), []
    for text in texts:
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        least = {(seed, min(xxhash.xxh64_intdigest(s, seed) for s in shingles)) for seed in range(4)}
        if seen.isdisjoint(least):
            kept.append(text)
        seen |= least
    return kept


def learn_patterns(rows: Iterable[tuple[str | None, int]]) -> list[Pattern]:
    """Patterns that tell toxic texts (label 1) from others (label 0).

    Copies of a toxic text count once, or all their words would look abusive.
    The best pattern is taken first; the others are taken if they are strong by
    themselves or explain texts that none before them did.  No toxic or no
    clean text gives no patterns.
    """
    rows = [(text or "", label) for text, label in rows]
    toxic = [_evidence(t) for t in _without_copies([t for t, label in rows if label == 1])]
    clean = [text for text, label in rows if label == 0]
    if not toxic or not clean:
        return []
    seen = Counter(stem for found in toxic for stem in found)
    known = {stem for stem, n in seen.items() if n >= 3}
    holders: dict[tuple[str, float], set[int]] = defaultdict(set)
    for i, found in enumerate(toxic):
        for stem in known.intersection(found):
            for needed in NEEDED:
                if found[stem] >= needed:
                    holders[stem, needed].add(i)
    false: Counter = Counter()
    for text in clean:
        for stem, weight in _evidence(text, known).items():
            false.update((stem, needed) for needed in NEEDED if weight >= needed)
    base = len(toxic) / (len(toxic) + len(clean))

    def gain(key: tuple[str, float], among: set[int]) -> float:
        right, wrong = len(holders[key] & among), false[key]
        share = right / max(1, right + wrong)
        if share <= LEAST_SHARE:
            return 0
        return right * math.log(share / base) + (
            wrong * math.log((1 - share) / (1 - base)) if wrong else 0)

    left = set(range(len(toxic)))
    full = {key: gain(key, left) for key in holders}
    patterns = []
    while True:
        gains = {key: new for key in full
                 if (new := gain(key, left)) >= LEAST_NEW_GAIN or full[key] >= LEAST_GAIN}
        if not gains:
            return patterns
        best = max(gains, key=lambda k: (gains[k], full[k], len(k[0]), -k[1], k[0]))
        right = len(holders[best])
        patterns.append(Pattern(*best, (right + 1) / (right + false[best] + 2)))
        left -= holders[best]
        # Other forms of the stem repeat the same evidence: only new texts count for them.
        stem = best[0].rstrip("$")
        full = {k: 0 if k[0].startswith(stem) or stem.startswith(k[0].rstrip("$")) else g
                for k, g in full.items() if k != best}


def toxicity(text: str | None, patterns: list[Pattern], finder: re.Pattern) -> float:
    """Chance that a text is toxic: one minus the chance that every match is harmless."""
    lowered = (text or "").lower()
    if not patterns or not finder.search(lowered):
        return 0.0
    found = _evidence(lowered, {p.stem for p in patterns})
    return 1 - math.prod(1 - p.chance for p in patterns if found.get(p.stem, 0) >= p.needed)


def stem_finder(patterns: list[Pattern]) -> re.Pattern:
    """One expression that finds any pattern's stem, or the words that make a threat."""
    sought = {p.stem.rstrip("$") for p in patterns}
    if any(stem[0] == THREAT[0] for stem in sought):
        sought = {stem for stem in sought if stem[0] != THREAT[0]} | set(VIOLENCE)
    return re.compile("|".join(map(re.escape, sorted(sought))))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                    id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> list[tuple[str | None, int]]:
    """About ``rows`` labelled texts, the same ones on every call."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        id_col).agg(F.max(label_col).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    return [tuple(r) for r in texts.orderBy(id_col).select("text", "label").collect()]


def toxicity_score(text: Column, patterns: list[Pattern]) -> Column:
    """The score of a text column."""
    finder = stem_finder(patterns)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(t, patterns, finder) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, patterns: list[Pattern], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col, score`` (0..1) for every row of ``docs``.

    NULL and empty texts score 0, as does everything if there are no patterns.
    Other columns are ignored; an empty table gives no rows.
    """
    return docs.select(id_col, toxicity_score(F.col(text_col), patterns).alias("score"))


def without_toxic(docs: DataFrame, patterns: list[Pattern], text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores below one half, all columns kept.

    NULL and empty texts stay.
    """
    return docs.where(toxicity_score(F.col(text_col), patterns) < 0.5)


def learned_patterns(spark: SparkSession, data_dir: str) -> list[Pattern]:
    """Patterns learned from the labelled documents of a folder that are not held out."""
    return learn_patterns(labelled_sample(corpus_table(spark, data_dir, "documents"),
                                          corpus_table(spark, data_dir, "labels").where(~is_held_out())))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from those not held out."""
    scores = score_toxicity(corpus_table(spark, data_dir, "documents"),
                            learned_patterns(spark, data_dir))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
