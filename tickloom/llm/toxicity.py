"""Toxicity scoring based on fuzzy lexicon matching and the context around each hit.

The lexicon starts from seed insults and is extended from labelled documents in Spark. Each hit's context gives
an intent score that separates abuse from quotation, and a logistic regression over the hits scores the text.
"""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, sliced_udf, with_struct_fields
from tickloom.llm.learning import bounded_sample, fit_logistic, sigmoid
from tickloom.llm.lexicon import LexiconAutomaton, Match, Term, best_match
from tickloom.workspace import ScratchTables

# Common English insults that seed the lexicon.
SEED_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)
# Benign words within the maximum edit distance of a seed insult.
SEED_ALLOWLIST = (
    "batch",
    "birch",
    "botch",
    "bustard",
    "butch",
    "cretan",
    "idiom",
    "idioms",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "mormon",
    "mormons",
    "morn",
    "worthiness",
    "wordless",
)
# Context words that signal direct address, reported speech and negation.
_SECOND_PERSON_WORDS = frozenset({"you", "your", "you're", "yourself", "u", "ur"})
_REPORTING_WORDS = frozenset(
    {
        "called",
        "calling",
        "insult",
        "phrase",
        "quote",
        "quoted",
        "said",
        "says",
        "slur",
        "term",
        "word",
        "wrote",
    }
)
_NEGATION_WORDS = frozenset({"aren't", "isn't", "never", "no", "not", "wasn't"})
_OPENING_QUOTES = tuple("\"'“‘„«")
_CLOSING_QUOTES = tuple("\"'”’“»")
# Maps leetspeak digits and symbols to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_WORD_PATTERN = re.compile(r"\$?[^\W_]+(?:[@$!*]+[^\W_]+)*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_PUNCTUATION = ".,;:!?()"
_CONTEXT_TOKENS = 5
_QUOTE_TOKENS = 20
_DENIAL_TOKENS = 2
_STEM_LENGTHS = range(4, 10)
_STEM_MARK = "…"
_TOKEN_CACHE_SIZE = 2**18

# Weights of the untrained model: the intercept, then the weights of intentional exact hits, intentional
# misspelled hits, quoted hits, and the densities of the first two.
_PRIOR_WEIGHTS = (-3.0, 5.0, 5.0, 0.0, 4.0, 4.0)
_HITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "term": pa.string(),
            "edits": pa.int32(),
            "meant": pa.float64(),
        }
    )
)
_SCORE_SCHEMA = "score double, hits array<struct<token: bigint, term: string, edits: int, meant: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, an allowlist of similarly spelled benign words, and the weights. The default needs no training."""

    terms: Sequence[Term] = tuple(map(Term, SEED_INSULTS))
    harmless: frozenset[str] = frozenset(SEED_ALLOWLIST)
    weights: Sequence[float] = _PRIOR_WEIGHTS


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` labelled documents, using only their full text for features.

    ``labels`` has the id column and ``toxic`` (0 or 1). Null labels are ignored, and conflicting labels for
    an id resolve to 1. Up to ``max_terms`` terms and as many allowlist words are learned. Returns the
    default model unless both classes are present.
    """
    doc_labels = labels.groupBy(F.col(id_col).alias("id")).agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    texts = docs.select(
        F.col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    )
    with ScratchTables() as scratch:
        examples, (num_toxic, num_examples) = scratch.store_measuring(
            texts.join(
                F.broadcast(bounded_sample(doc_labels, max_examples)), "id"
            ).dropDuplicates(["id"]),
            "labelled-texts",
            F.array(F.count_if("toxic"), F.count("*")),
        )
        if not 0 < num_toxic < num_examples:
            return ToxicityModel()
        model = ToxicityModel(
            _learn_terms(examples, num_toxic / num_examples, max_terms, scratch)
        )
        model = replace(
            model,
            harmless=model.harmless | _learn_allowlist(examples, model, max_terms),
        )
        features = _analyser_udf(
            model, _TextAnalyser.evidence, pa.list_(pa.float64()), "array<double>"
        )(F.col("text"))
        table = examples.select(features.alias("evidence"), "toxic").toArrow()
    weights = fit_logistic(
        np.array(table["evidence"].to_pylist()),
        table["toxic"].to_numpy(),
        0.3,
        np.array(_PRIOR_WEIGHTS),
    )
    return replace(model, weights=tuple(weights.round(6)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and the lexicon ``hits`` it is based on.

    Each hit has the ``token`` index, the matched ``term``, the edit distance (``edits``) and an intent score
    from 0 to 1 (``meant``). Null and empty texts score the same as texts with no hits. Rows are scored
    independently, without a shuffle. Existing ``score`` and ``hits`` columns are replaced; others are preserved.
    """
    arrow_type = pa.struct({"score": pa.float64(), "hits": _HITS_ARROW_TYPE})
    return with_struct_fields(
        docs,
        _analyser_udf(model, _TextAnalyser.scored, arrow_type, _SCORE_SCHEMA)(
            null_to_empty(text_col)
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`score_toxicity` score is below ``threshold``, without modifying them."""
    score_udf = _analyser_udf(
        model, lambda analyser, text: analyser.scored(text)[0], pa.float64(), "double"
    )
    return docs.filter(score_udf(null_to_empty(text_col)) < threshold)


def _learn_terms(
    examples: DataFrame, base_rate: float, max_terms: int, scratch: ScratchTables
) -> list[Term]:
    """Return the seed terms plus the words and stems that are the strongest signal in at least three toxic documents.

    Each document votes for only one term, so benign words in a frequently duplicated insult get no votes.
    A term's weight is the smoothed fraction of documents containing it that are toxic.
    """
    terms_udf = _analyser_udf(
        ToxicityModel(),
        _TextAnalyser.possible_terms,
        pa.list_(pa.string()),
        "array<string>",
    )

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.select(
            "id", "toxic", terms_udf(F.col("text")).alias("term")
        ).withColumn("term", F.explode("term"))

    num_toxic, num_clean = F.col("bad"), F.col("good")
    term_counts = (
        explode_terms(examples)
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        )
    )
    is_seed = F.col("term").isin(*SEED_INSULTS)
    is_predictive = (num_toxic >= 3) & (
        num_toxic >= (num_toxic + num_clean) * (1 + base_rate) / 2
    )
    term_counts = scratch.store(
        term_counts.filter(is_seed | is_predictive), "term-counts"
    )

    toxic_rate = (num_toxic + 0.5) / (num_toxic + num_clean + 1)
    log_likelihood_ratio = num_toxic * F.log(
        toxic_rate / base_rate
    ) + num_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    specificity = F.struct(
        ~F.col("term").endswith(_STEM_MARK), F.length("term"), "term"
    )
    term_votes = (
        explode_terms(examples.filter("toxic"))
        .join(term_counts.filter(is_predictive), "term")
        .groupBy("id")
        .agg(
            F.max_by("term", F.struct(log_likelihood_ratio, specificity)).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("votes"))
    )
    selected_terms = term_counts.join(term_votes, "term", "left").filter(
        is_seed | (F.col("votes") >= 3)
    )
    selected_terms = selected_terms.orderBy(~is_seed, F.desc("votes"), "term").limit(
        max_terms + len(SEED_INSULTS)
    )
    weight = (num_toxic + F.when(is_seed, 2).otherwise(0)) / (num_toxic + num_clean + 2)
    weights = dict.fromkeys(SEED_INSULTS, 1.0) | dict(
        selected_terms.select("term", weight).collect()
    )
    return [
        Term(term.removesuffix(_STEM_MARK), weights[term], term.endswith(_STEM_MARK))
        for term in sorted(weights)
    ]


def _learn_allowlist(
    examples: DataFrame, model: ToxicityModel, max_words: int
) -> set[str]:
    """Return fuzzy matches found in multiple clean documents. Rarer ones stay as hits so training sees their error rate."""
    misspellings_udf = _analyser_udf(
        model, _TextAnalyser.misspellings, pa.list_(pa.string()), "array<string>"
    )
    words = examples.filter(~F.col("toxic")).select(
        misspellings_udf(F.col("text")).alias("words")
    )
    word_counts = (
        words.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter("count > 1")
    )
    return {
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    }


def _analyser_udf(
    model: ToxicityModel, func: Callable, arrow_type: pa.DataType, schema: str
) -> Callable[[Column], Column]:
    """Build a UDF that calls ``func(analyser, text)``, creating one analyser per task."""

    def make_batch_func() -> Callable[[pa.Array], pa.Array]:
        analyser = _TextAnalyser(model)
        return lambda texts: pa.array(
            [func(analyser, text) for text in texts.to_pylist()], arrow_type
        )

    return sliced_udf(make_batch_func, schema)


class _TextAnalyser:
    """Applies a model to texts. Tokenises on whitespace and matches the words in each token against the lexicon."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._automaton = LexiconAutomaton(model.terms)
        self._match = lru_cache(_TOKEN_CACHE_SIZE)(self._match_token)
        self._words = lru_cache(_TOKEN_CACHE_SIZE)(_words)

    def scored(self, text: str) -> tuple[float, list[tuple]]:
        hits, num_tokens = self._hits(text)
        probability = sigmoid(
            math.sumprod(self._model.weights, _extract_features(hits, num_tokens))
        )
        return probability, [
            (index, match.term.text, match.edits, intent)
            for index, match, intent in hits
        ]

    def evidence(self, text: str) -> list[float]:
        return _extract_features(*self._hits(text))

    def possible_terms(self, text: str) -> list[str]:
        words = {
            word for token in set(text.lower().split()) for word in self._words(token)
        }
        stems = {
            word[:length]
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        }
        return [*words, *(stem + _STEM_MARK for stem in stems)]

    def misspellings(self, text: str) -> list[str]:
        words = {
            word
            for token in filter(self._match, set(text.lower().split()))
            for word in _words(token)
        }
        return [
            word
            for word in words
            if (match := self._automaton.match(word)) and match.edits
        ]

    def _hits(self, text: str) -> tuple[list[tuple[int, Match, float]], int]:
        tokens = text.lower().split()
        matches = list(map(self._match, tokens))
        return [
            (index, matches[index], intent_score(tokens, index))
            for index in compress(count(), matches)
        ], len(tokens)

    def _match_token(self, token: str) -> Match | None:
        matches = [
            match
            for word in _words(token)
            if (match := self._automaton.match(word))
            and not (match.edits and word in self._model.harmless)
        ]
        return best_match(matches) if matches else None


def _words(token: str) -> list[str]:
    """Extract a token's words, normalising repeated characters and leetspeak. Numbers are skipped."""
    words = _WORD_PATTERN.findall(
        _REPEATED_CHAR_PATTERN.sub(r"\1", token)
        if _REPEATED_CHAR_PATTERN.search(token)
        else token
    )
    return [
        word if word.isalpha() else word.translate(_LEETSPEAK_TABLE)
        for word in words
        if not word.isdigit()
    ]


def intent_score(tokens: Sequence[str], index: int) -> float:
    """Score the hit at ``index``: near 1 if it targets someone, near 0 if it is quoted, reported or negated."""

    def strip_punctuation(start: int, end: int) -> Iterable[str]:
        return (
            token.strip(_PUNCTUATION + '"“”') for token in tokens[max(0, start) : end]
        )

    context_words = set(
        strip_punctuation(index - _CONTEXT_TOKENS, index + _CONTEXT_TOKENS + 1)
    )
    is_directed = bool(context_words & _SECOND_PERSON_WORDS)
    is_reported = bool(context_words & _REPORTING_WORDS)
    is_negated = not _NEGATION_WORDS.isdisjoint(
        strip_punctuation(index - _DENIAL_TOKENS, index)
    )
    return float(
        sigmoid(
            2.5
            + 1.0 * is_directed
            - 3.0 * _is_quoted(tokens, index)
            - 2.5 * is_reported
            - 4.5 * is_negated
        )
    )


def _is_quoted(tokens: Sequence[str], index: int) -> bool:
    """Return whether the token at ``index`` is inside a quotation that opens and closes within the surrounding window."""
    start = max(0, index - _QUOTE_TOKENS)
    in_quote = False
    for position, token in enumerate(tokens[start : index + _QUOTE_TOKENS + 1], start):
        token = token.strip(_PUNCTUATION)
        in_quote |= position <= index and token.startswith(_OPENING_QUOTES)
        if token.endswith(_CLOSING_QUOTES):
            if position >= index:
                return in_quote
            in_quote = False
    return False


def _extract_features(
    hits: list[tuple[int, Match, float]], num_tokens: int
) -> list[float]:
    exact = sum(
        match.term.weight * intent for _, match, intent in hits if not match.edits
    )
    misspelled = sum(
        match.term.weight * intent for _, match, intent in hits if match.edits
    )
    quoted = sum(
        match.term.weight * (1 - intent) for _, match, intent in hits if intent < 0.5
    )
    densities = (
        math.sqrt(total_weight / max(1, num_tokens))
        for total_weight in (exact, misspelled)
    )
    return [
        1.0,
        math.log1p(exact),
        math.log1p(misspelled),
        math.log1p(quoted),
        *densities,
    ]
