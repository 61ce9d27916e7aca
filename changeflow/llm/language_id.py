"""Language identification using unigram models over a published subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is the sum over all
its segmentations (Kudo, "Subword regularization", 2018), computed with the forward algorithm.
Words are runs of letters, lowercased and prefixed with a space.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, struct, xxhash64

from changeflow.llm.batches import (
    BATCH_BYTES,
    MemoizedFunction,
    Strings,
    Words,
    lengths_to_offsets,
    apply_text_udf,
    ranges,
    rebatch,
    slices,
    sum_segments,
    sanitized_text,
)
from changeflow.llm.lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from changeflow.llm.vocabularies import MULTILINGUAL_PIECES_FILE, read_pieces
from changeflow.runtime import materialize, scratch_scope

UNDETERMINED = "und"
# Caps the model size: it is sent to every task and takes four bytes per language and piece.
MAX_LANGUAGES = 500

# Interpolation weights for the per-language, pooled and uniform distributions. The latter two
# prevent a single foreign word from ruling out a language.
_SMOOTHING_WEIGHTS = (0.98, 0.019, 0.001)
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``log_probabilities`` has a row per trie piece and a column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def fit_language_model(
    labelled: DataFrame,
    *,
    vocabulary: str = MULTILINGUAL_PIECES_FILE,
    sample_documents: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` using expectation maximisation, one Spark job per iteration.

    About ``sample_documents`` distinct texts per language are sampled by hash; priors use all rows.
    Only the expected count of each piece in each language is collected to the driver. Rows with a
    null language are ignored. ``vocabulary`` is a ``.tiktoken`` rank file.
    """
    labelled = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    trie = PieceTrie.of(
        piece for piece in read_pieces(vocabulary) if piece == piece.lower()
    )
    counts = np.zeros((trie.size, len(doc_counts)))
    if doc_counts:
        lang_id = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
        bucket = pmod(xxhash64("text"), get(lit(list(doc_counts.values())), lang_id))
        sample = labelled.where(bucket < sample_documents).select(
            lang_id.alias("language"), "text"
        )
        words = sample.distinct().mapInArrow(
            _count_words, "language int, word binary, uses bigint"
        )
        words = words.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
        with scratch_scope(labelled.sparkSession):
            words = materialize(words, "words")
            for _ in range(iterations):
                counts = _compute_expected_counts(
                    words, trie, _smoothed_log_probabilities(counts)
                )
    return LanguageModel(
        tuple(doc_counts),
        np.log(list(doc_counts.values())),
        _smoothed_log_probabilities(counts),
        trie,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its posterior probability, ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Texts are never truncated; words longer
    than ``MAX_WORD_BYTES`` are scored in chunks of that length. Rows are scored independently,
    without a shuffle, so ids and duplicate rows do not affect the result.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows identified as one of the model's languages with at least ``min_score``."""
    prediction = _predict_language(model)
    return docs.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    batch_bytes = min(BATCH_BYTES, 4 * BATCH_BYTES // len(model.languages))
    return apply_text_udf(
        sanitized_text(),
        "lang_pred string, score double",
        lambda: _build_scorer(model),
        batch_bytes,
    )


def _build_scorer(model: LanguageModel) -> Callable[[Strings], pa.Array]:
    num_langs = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])

    def score_words(words: Strings) -> pa.Array:
        """Return each word's log-likelihood per language and whether it contains a letter."""
        chunks, bounds = _chunk_words(words.lower())
        scores = np.empty((len(chunks), num_langs))
        chunk_array = chunks.to_arrow()
        for rows in slices(chunks.lengths, _LATTICE_CELLS // num_langs):
            lattice = Lattice(Strings.of(chunk_array[rows]), model.trie)
            scores[rows] = lattice.log_likelihoods(model.log_probabilities)
        columns = np.column_stack([sum_segments(scores, bounds), words.have_letter()])
        return pa.FixedSizeListArray.from_arrays(
            columns.astype(np.float32).ravel(), num_langs + 1
        )

    cached_scorer = MemoizedFunction(score_words)

    def score_texts(texts: Strings) -> pa.Array:
        words = Words.of(texts)
        word_scores = (
            cached_scorer(words.spellings)
            .flatten()
            .to_numpy()
            .reshape(-1, num_langs + 1)
        )
        totals = sum_segments(word_scores.astype(np.float64), words.bounds)
        log_joint = totals[:, :num_langs] + model.log_priors
        has_letter = totals[:, num_langs] > 0
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        preds = labels.take(np.where(has_letter, log_joint.argmax(axis=1), num_langs))
        return pa.StructArray.from_arrays(
            [preds, posterior * has_letter], ["lang_pred", "score"]
        )

    return score_texts


def _chunk_words(words: Strings) -> tuple[Strings, np.ndarray]:
    """Prefix words with a space and split them into chunks that fit a lattice.

    Return the chunks and each word's bounds within them.
    """
    data = np.insert(words.data, words.offsets[:-1], ord(" "))
    chunk_counts = words.lengths // MAX_WORD_BYTES + 1
    word_starts = np.repeat(words.offsets[:-1] + np.arange(len(words)), chunk_counts)
    chunk_starts = word_starts + MAX_WORD_BYTES * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return Strings(data, np.append(chunk_starts, len(data))), lengths_to_offsets(
        chunk_counts
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        words = Words.of(Strings.of(batch["text"]))
        lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(words.bounds))
        lowered = words.spellings.lower().to_arrow().cast("binary")
        table = pa.table({"language": lang_ids, "word": lowered})
        table = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from table.rename_columns({"count_all": "uses"}).to_batches()


def _compute_expected_counts(
    words: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in rebatch(batches, "word", _LATTICE_CELLS):
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                lang_batch = batch.filter(lang_ids == lang_id)
                chunks, bounds = _chunk_words(Strings.of(lang_batch["word"]))
                weights = np.repeat(lang_batch["uses"].to_numpy(), np.diff(bounds))
                lattice = Lattice(chunks, trie)
                totals[lang_id] += lattice.expected_counts(
                    log_probabilities[:, lang_id], weights
                )
        for lang_id, weights in totals.items():
            piece_ids = np.flatnonzero(weights)
            flat_indices = piece_ids * log_probabilities.shape[1] + lang_id
            yield pa.record_batch({"cell": flat_indices, "uses": weights[piece_ids]})

    partial_counts = words.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    flat_indices, weights = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    counts = np.zeros(log_probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = weights.to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed log-probabilities. All-zero counts give a uniform distribution."""
    lang_probs = (counts + 1e-9) / (counts + 1e-9).sum(axis=0)
    pooled_probs = lang_probs.sum(axis=1, keepdims=True) / max(lang_probs.shape[1], 1)
    lang_weight, pooled_weight, uniform_weight = _SMOOTHING_WEIGHTS
    probs = (
        lang_weight * lang_probs
        + pooled_weight * pooled_probs
        + uniform_weight / len(counts)
    )
    return np.log(probs).astype(np.float32)
