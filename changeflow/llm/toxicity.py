"""Toxic span detection and document scoring with a word-level conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from changeflow.llm.batches import (
    MemoizedFunction,
    Strings,
    Words,
    find_marked_runs,
    apply_text_udf,
    sum_segments,
    sanitized_text,
)
from changeflow.llm.crf import TokenSequences, Tagger
from changeflow.llm.token_labels import label_tokens
from changeflow.runtime import materialize, scratch_scope, union_all

SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"

# The training sample understates false positives, so this pseudocount is added. For small samples
# it is capped at the given fraction of the positives expected in toxic text of the same length.
_UNSEEN_FALSE_MARKS = 20.0
_UNSEEN_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger, its per-word positive rates in clean and toxic texts, and the toxic prior odds."""

    tagger: Tagger
    clean_rate: float
    toxic_rate: float
    prior_odds: float

    def document_scores(
        self, marginal_sums: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each text is toxic, given the sum of its word marginals.

        The sum is modelled as geometric, with a mean set by the class rate. The high variance lets
        a short toxic passage flag a long text, while a single ambiguous word does not.
        """
        n_words = np.maximum(n_words, 1)
        length_factor = np.log(
            (1 + self.clean_rate * n_words) / (1 + self.toxic_rate * n_words)
        )
        toxic_word_weight = np.log(self.toxic_rate / self.clean_rate) + length_factor
        log_odds = (
            np.log(self.prior_odds) + length_factor + marginal_sums * toxic_word_weight
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    has_spans: bool = False,
    sample_rows: int = 5000,
    sample_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, with columns ``doc_id`` and ``toxic`` (0 or 1).

    With ``has_spans``, a word is toxic if it starts within a label's character ``spans``. Otherwise
    ``label_tokens`` infers the token labels. Training uses a hash-based sample of at most
    ``sample_rows`` whole texts and ``sample_bytes`` per class; the class prior is computed before
    sampling.

    Null labels and labels with no matching document are ignored. A document with several labels is
    toxic if any of them is. Sampled texts are deduplicated. Without toxic examples, no text scores
    above 0.5.
    """
    spans = col("spans") if has_spans else lit(None)
    doc_labels = (
        labels.select(
            "doc_id",
            col("toxic").cast("boolean"),
            spans.cast(SPANS_SCHEMA).alias("spans"),
        )
        .where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with scratch_scope(docs.sparkSession):
        doc_labels = materialize(doc_labels, "labels")
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        sample = _sample_training_data(docs, doc_labels, sample_rows, sample_bytes)
    prior_odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    return _fit_sample(sample, has_spans, prior_odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the ``spans`` of words with toxic probability above 0.5.

    A span's ``start`` and ``end`` are zero-based character offsets, with ``end`` exclusive. Null
    and empty texts have no spans and score close to the class prior. Long texts are not truncated.
    Rows are processed independently, without a shuffle, so ids and duplicate rows do not affect
    the result.
    """

    def build_scorer():
        score_words = MemoizedFunction(
            lambda words: pa.array(model.tagger.word_scores(words.lower()))
        )

        def score_batch(texts: Strings) -> pa.Array:
            words = Words.of(texts)
            marginals = model.tagger.marginals(
                score_words(words.spellings).to_numpy(), words.bounds
            )
            marginal_sums = sum_segments(marginals, words.bounds)
            run_starts, run_stops = find_marked_runs(marginals > 0.5, words.bounds)
            text_indices = texts.owners(words.starts[run_starts])
            byte_offsets = np.array(
                [words.starts[run_starts], words.ends[run_stops - 1]]
            )
            spans = pa.StructArray.from_arrays(
                _byte_to_char_offsets(texts, text_indices, byte_offsets),
                ["start", "end"],
            )
            spans = pa.ListArray.from_arrays(
                np.searchsorted(run_starts, words.bounds), spans
            )
            scores = model.document_scores(marginal_sums, np.diff(words.bounds))
            return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])

        return score_batch

    prediction = apply_text_udf(
        sanitized_text(), f"score double, spans {SPANS_SCHEMA}", build_scorer
    )
    return docs.withColumns({"score": prediction.score, "spans": prediction.spans})


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic stratified sample within the per-class row and byte limits.

    At most ``max_rows`` labels per class are broadcast, so only the sampled texts are shuffled.
    """
    labels = labels.withColumn("draw", xxhash64("doc_id"))
    sampled_labels = union_all(
        labels.where(labels.toxic == toxic).orderBy("draw").limit(max_rows)
        for toxic in (False, True)
    )
    texts = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.max("spans").alias("spans"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    )
    texts = materialize(texts.where(col("bytes") <= max_bytes), "sample")

    def sample_class(toxic: bool) -> DataFrame:
        class_df = texts.where(texts.toxic == toxic)
        candidates = class_df.select("draw", "bytes").orderBy("draw").take(max_rows)
        n_rows = np.searchsorted(
            np.cumsum([row.bytes for row in candidates]), max_bytes, "right"
        )
        return (
            class_df.where(class_df.draw <= candidates[n_rows - 1].draw)
            if candidates
            else class_df
        )

    sample = union_all(map(sample_class, (False, True))).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])


def _fit_sample(sample: pa.Table, has_spans: bool, prior_odds: float) -> ToxicityModel:
    texts = Strings.of(sample["text"].combine_chunks())
    toxic = sample["toxic"].to_numpy()
    words = Words.of(texts)
    encoded = words.spellings.lower().to_arrow().dictionary_encode()
    sequences = TokenSequences(
        Strings.of(encoded.dictionary), encoded.indices.to_numpy(), words.bounds
    )
    if has_spans:
        token_labels = _words_in_spans(texts, words, sample["spans"].to_pylist())
    else:
        token_labels = label_tokens(sequences, toxic)
    tagger = Tagger.fit(sequences, token_labels)

    scores = tagger.word_scores(sequences.vocabulary)[sequences.tokens]
    marginals = tagger.marginals(scores, words.bounds)
    in_toxic = toxic.repeat(np.diff(words.bounds))
    toxic_rate = (marginals[in_toxic].sum() + 1) / (in_toxic.sum() + 1)
    pseudocount = min(
        _UNSEEN_FALSE_MARKS, _UNSEEN_SHARE * toxic_rate * (np.sum(~in_toxic) + 1)
    )
    clean_rate = (marginals[~in_toxic].sum() + pseudocount) / (np.sum(~in_toxic) + 1)
    if not token_labels.any():
        clean_rate = toxic_rate
    return ToxicityModel(tagger, min(clean_rate, toxic_rate), toxic_rate, prior_odds)


def _byte_to_char_offsets(
    texts: Strings, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the shared UTF-8 buffer to character offsets within each text."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_starts = texts.offsets[text_indices]
    extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_starts
    )
    return byte_offsets - text_starts - extra_bytes


def _words_in_spans(texts: Strings, words: Words, spans_by_text: list) -> np.ndarray:
    char_starts = _byte_to_char_offsets(texts, texts.owners(words.starts), words.starts)
    in_span = np.zeros(len(char_starts), bool)
    for start, stop, spans in zip(words.bounds, words.bounds[1:], spans_by_text):
        for span in spans or ():
            word_range = np.searchsorted(
                char_starts[start:stop], [span["start"], span["end"]]
            )
            in_span[slice(*start + word_range)] = True
    return in_span
