"""Abusive term lexicon, built from a short seed list plus words and stems learned from labelled documents."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.fuzzy_lexicon import Entry, FuzzyLexicon

# English seed terms, and benign words that would otherwise be false positives in fuzzy matching.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)
LOOKALIKES = (
    "batch",
    "birch",
    "boron",
    "botch",
    "bustard",
    "butch",
    "ditch",
    "hitch",
    "idiom",
    "itch",
    "maroon",
    "mormon",
    "morn",
    "pitch",
    "witch",
)

STEM_LENGTHS = (4, 8)
# Z-score for the Wilson lower bound on a term's observed toxic rate, which determines its weight.
WILSON_Z = 3.0
MIN_WEIGHT = 0.1
EDIT_DISCOUNT = 0.85
MAX_TERMS = 5_000
MAX_LOOKALIKES = 100_000


class Lexicon(NamedTuple):
    """Lexicon entries with their exact and fuzzy match weights, plus the words excluded from fuzzy matching."""

    entries: list[Entry]
    weights: list[float]
    misspelt_weights: list[float]
    lookalikes: frozenset[str]

    def strength(self, word: str, matches: list[tuple[int, int]]) -> float:
        """Return an abuse score from 0 to 1 for ``word``, given its lexicon matches."""
        exact = [self.weights[idx] for idx, edits in matches if not edits]
        fuzzy = [
            self.misspelt_weights[idx] * EDIT_DISCOUNT**edits
            for idx, edits in matches
            if edits
        ]
        return max(exact if word in self.lookalikes else exact + fuzzy, default=0.0)


def count_word_uses(labelled_docs: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each ``word``, given rows of ``doc_id, tokens, toxic``.

    Toxic occurrences are deduplicated by context (previous and next token), so duplicated text does not inflate them.
    """
    tokens = F.col("tokens")
    context_hash = F.xxhash64(
        F.get(tokens, F.col("place") - 1), F.get(tokens, F.col("place") + 1)
    )
    toxic_counts = (
        labelled_docs.filter("toxic")
        .select("doc_id", "tokens", F.posexplode(tokens).alias("place", "word"))
        .groupBy("word", context_hash)
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("word")
        .agg(F.count_distinct("doc_id").alias("toxic"))
    )
    clean_words = labelled_docs.filter("NOT toxic").select(
        F.explode(F.array_distinct(tokens)).alias("word")
    )
    return toxic_counts.join(
        clean_words.groupBy("word").agg(F.count("*").alias("clean")), "word", "full"
    ).fillna(0)


def _term_weight(base_rate: float) -> Column:
    """Return the Wilson lower bound on a term's toxic rate, rescaled so that ``base_rate`` maps to 0."""
    toxic = F.col("toxic")
    total = F.col("toxic") + F.col("clean")
    margin = WILSON_Z * F.sqrt(toxic * F.col("clean") / total + WILSON_Z**2 / 4)
    return (
        (toxic + WILSON_Z**2 / 2 - margin) / (total + WILSON_Z**2) - base_rate
    ) / (1 - base_rate)


def _learn_terms(counts: DataFrame) -> list[dict]:
    """Return the highest-weighted words and stems that occur mostly in toxic documents."""
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return []
    base_rate = toxic_total / (toxic_total + clean_total)
    stems = (
        counts.withColumn("length", F.explode(F.sequence(*map(F.lit, STEM_LENGTHS))))
        .filter(F.col("length") < F.length("word"))
        .groupBy(F.left("word", F.col("length")).alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.expr("count_if(toxic > 0) AS forms"),
        )
        .filter("forms > 2")
    )
    terms = counts.withColumn("is_stem", F.lit(False)).unionByName(
        stems.drop("forms").withColumn("is_stem", F.lit(True))
    )
    return (
        terms.filter(
            F.col("toxic") / (F.col("toxic") + F.col("clean")) >= (1 + base_rate) / 2
        )
        .select("word", "is_stem", _term_weight(base_rate).alias("weight"))
        .filter(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("weight"), "word", "is_stem")
        .limit(MAX_TERMS)
        .toArrow()
        .to_pylist()
    )


def _find_fuzzy_matches(counts: DataFrame, entries: list[Entry]) -> list[dict]:
    """Return the words that match an ``entry`` inexactly, with their counts, sorted by descending ``clean`` count."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = FuzzyLexicon(entries)
        for batch in batches:
            entry_ids = [
                [idx for idx, edits in automaton.matches(word) if edits]
                for word in batch["word"].to_pylist()
            ]
            yield batch.append_column(
                "entry", pa.array(entry_ids, pa.list_(pa.int32()))
            )

    matches = counts.mapInArrow(
        match_batches, "word string, toxic bigint, clean bigint, entry array<int>"
    )
    sorted_matches = matches.withColumn("entry", F.explode("entry")).orderBy(
        F.desc("clean"), "word", "entry"
    )
    return sorted_matches.limit(MAX_LOOKALIKES).toArrow().to_pylist()


def learn_lexicon(counts: DataFrame, seed_terms: Sequence[str] = INSULTS) -> Lexicon:
    """Build a lexicon of ``seed_terms`` (weight 1) and up to ``MAX_TERMS`` learned from ``count_word_uses`` output.

    Words of five or more characters match within edit distance 1, and seed terms of eight or more within 2. Words
    that occur mostly in clean documents are excluded from fuzzy matching. If many of a term's rare fuzzy matches are
    clean, an unseen one is likely clean too, so that term's fuzzy match weight is reduced.
    """
    learned_terms = _learn_terms(counts)
    entries = [
        Entry(term.lower(), (len(term) >= 5) + (len(term) >= 8)) for term in seed_terms
    ]
    entries += [
        Entry(t["word"], int(len(t["word"]) >= 5 and not t["is_stem"]), t["is_stem"])
        for t in learned_terms
    ]
    weights = [1.0] * len(seed_terms) + [term["weight"] for term in learned_terms]
    fuzzy_matches = _find_fuzzy_matches(counts, entries)
    rare_toxic = [1] * len(entries)
    rare_total = [1] * len(entries)
    for match in fuzzy_matches:
        if match["toxic"] + match["clean"] == 1:
            rare_toxic[match["entry"]] += match["toxic"]
            rare_total[match["entry"]] += 1
    fuzzy_weights = [
        w * (toxic / total) ** 2
        for w, toxic, total in zip(weights, rare_toxic, rare_total, strict=True)
    ]
    lookalikes = {
        match["word"] for match in fuzzy_matches if match["clean"] > match["toxic"]
    }
    return Lexicon(
        entries, weights, fuzzy_weights, frozenset(lookalikes.union(LOOKALIKES))
    )
