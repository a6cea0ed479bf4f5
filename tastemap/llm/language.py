"""Language identification with unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language is a probability distribution over the pieces of a public byte-level vocabulary. A text's likelihood is
the product of its word likelihoods, and a word's likelihood is the sum over all its segmentations into pieces. Words
are lower-cased runs of ASCII letters and non-ASCII characters; long runs are split into a new word every 64 bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemap.llm.lattice import PieceTrie
from tastemap.llm.tasks import (
    add_columns,
    split_batches_by_size,
    map_batches,
    cache_per_worker,
    make_temp_column_name,
)
from tastemap.llm.vocabulary import read_ranks, get_tokenizer_path
from tastemap.llm.words import (
    WordCache,
    to_binary_array,
    sizes_to_offsets,
    find_words,
    flatten_bytes,
    offsets_to_segment_ids,
)
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import materialize_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

_MAX_LANGUAGES = 500
_WORD_BYTES = 64
_LATTICE_BATCH_WORDS = 4096
_MAX_BUFFERED_WORDS = 1 << 20

# Probability mass distributed uniformly, so that no piece has zero probability in any language.
_SMOOTHING = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, familiarity double"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row for each piece of ``trie`` and a column for each of ``languages``."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def fit(
    labelled_df: DataFrame, vocabulary_path: str | None = None, iterations: int = 2
) -> LanguageModel:
    """Fit a model by expectation maximisation on the full ``text`` and the ``lang`` label of every row.

    Words are counted once, with per-task pre-aggregation to avoid skew from a dominant language; the iterations then
    run on distinct words. Rows with a null label or no words are skipped, and duplicate rows count each time. If no
    usable rows remain, the model has no languages. Other columns are ignored.
    """
    spark = labelled_df.sparkSession
    trie = PieceTrie(
        list(read_ranks(vocabulary_path or get_tokenizer_path(VOCABULARY_FILE)))
    )
    examples_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts_df = map_batches(
        examples_df, _count_words, "lang string, word binary, n bigint"
    )
    word_counts = materialize_table(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = (
        word_counts.frame.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages.")

    languages = tuple(row.lang for row in totals)
    uniform_log_probs = np.full((trie.size, len(languages)), -np.log(trie.size))
    model = LanguageModel(
        languages, trie, uniform_log_probs, np.log([row.n for row in totals])
    )
    word_counts_df = word_counts.frame.repartition(
        task_count(spark, word_counts.rows), "word"
    )
    for _ in range(iterations if languages else 0):
        model = _run_em_step(model, word_counts_df)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    The score is relative to the trained languages only. ``familiarity`` indicates whether the text is in any of them:
    it is the log-likelihood ratio of the predicted language to a uniform model, in bits per byte of the text's words.

    Texts that are null or have no letters get ``und`` and zeros, as do all texts if the model has no languages.
    Ties are broken by language name. Rows are classified independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through unread; any with the same name as a result column is replaced.
    """
    get_classifier = _broadcast_classifier(docs, model)
    return add_columns(
        docs,
        [col("text").cast("string")],
        lambda texts: get_classifier()(texts),
        _RESULT_SCHEMA,
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    min_familiarity: float = -0.5,
) -> DataFrame:
    """Keep rows that :func:`identify_language` assigns a language with at least ``min_score`` and ``min_familiarity``.

    Rows are returned unchanged. A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    get_classifier = _broadcast_classifier(docs, model)

    def meets_thresholds(texts: pa.Array) -> list[pa.Array]:
        scores, familiarity = (
            column.to_numpy() for column in get_classifier()(texts)[1:]
        )
        return [
            pa.array(
                (scores > 0) & (scores >= min_score) & (familiarity >= min_familiarity)
            )
        ]

    flag = make_temp_column_name(docs)
    return (
        add_columns(
            docs, [col("text").cast("string")], meets_thresholds, f"{flag} boolean"
        )
        .where(flag)
        .drop(flag)
    )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word bytes, the word offsets and the index of each word's source text."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = find_words(is_word_byte, text_offsets)
    run_offsets = sizes_to_offsets((ends - starts - 1) // _WORD_BYTES + 1)
    run_ids = offsets_to_segment_ids(run_offsets)
    starts = starts[run_ids] + _WORD_BYTES * (
        np.arange(len(run_ids)) - run_offsets[run_ids]
    )
    sizes = np.minimum(ends[run_ids] - starts, _WORD_BYTES)
    return (
        data[is_word_byte],
        sizes_to_offsets(sizes),
        offsets_to_segment_ids(np.searchsorted(starts, text_offsets)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(
            ["lang", "word"], use_threads=False
        )
        return (
            groups.aggregate([([], "count_all")])
            .rename_columns(["lang", "word", "n"])
            .to_batches()
        )

    buffer = []
    for batch in split_batches_by_size(batches):
        data, offsets, text_ids = _split_words(batch["text"])
        buffer.append(
            pa.record_batch(
                {
                    "lang": batch["lang"].take(text_ids),
                    "word": to_binary_array(data, offsets),
                }
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one expectation maximisation step. The driver collects at most one value per piece and language."""
    get_model = cache_per_worker(word_counts_df.sparkSession, lambda: model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_model = get_model()
        counts = np.zeros(worker_model.log_probabilities.shape)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_idx = worker_model.languages.index(language.as_py())
                lattice = worker_model.trie.lattice(lang_batch["word"])
                counts[:, lang_idx] += lattice.expected_counts(
                    worker_model.log_probabilities[:, lang_idx].copy(),
                    lang_batch["n"].to_numpy(),
                )
        piece_ids, lang_ids = np.nonzero(counts)
        yield pa.record_batch(
            {
                "piece": piece_ids,
                "language": lang_ids,
                "uses": counts[piece_ids, lang_ids],
            }
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "piece bigint, language bigint, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(
        counts
    )
    return LanguageModel(
        model.languages, model.trie, np.log(probabilities), model.log_priors
    )


def _broadcast_classifier(
    docs: DataFrame, model: LanguageModel
) -> Callable[[], "_Judge"]:
    return cache_per_worker(docs.sparkSession, lambda: _Judge(model))


class _Judge:
    """Per-worker language classifier that caches word scores."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        uniform_log_probs = np.full((model.trie.size, 1), -np.log(model.trie.size))
        self._weights = np.hstack([model.log_probabilities, uniform_log_probs])
        self._word_scores = WordCache(self._score_words)
        self._names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        n_languages = len(self._model.languages)
        if not n_languages:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                *[pa.repeat(0.0, len(texts))] * 2,
            ]
        data, offsets, text_ids = _split_words(texts)
        word_scores = (
            flatten_bytes(self._word_scores(data, offsets))[0]
            .view(np.float32)
            .reshape(-1, n_languages + 1)
        )
        text_scores = np.stack(
            [np.bincount(text_ids, column, len(texts)) for column in word_scores.T],
            axis=1,
        )
        log_joint = text_scores[:, :-1] + self._model.log_priors
        best_lang_ids = log_joint.argmax(axis=1)
        saved_bits = (
            text_scores[np.arange(len(texts)), best_lang_ids] - text_scores[:, -1]
        ) / np.log(2)
        familiarity = saved_bits / np.maximum(
            np.bincount(text_ids, np.diff(offsets), len(texts)), 1
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = self._names.take(np.where(has_letter, best_lang_ids, n_languages))
        return [
            labels,
            pa.array(posterior * has_letter),
            pa.array(np.where(has_letter, familiarity, 0.0)),
        ]

    def _score_words(self, words: pa.Array) -> pa.Array:
        trie, weights = self._model.trie, self._weights
        lattices = (
            trie.lattice(words.slice(start, _LATTICE_BATCH_WORDS))
            for start in range(0, len(words), _LATTICE_BATCH_WORDS)
        )
        scores = np.concatenate(
            [lattice.log_likelihoods(weights) for lattice in lattices]
        ).astype(np.float32)
        return to_binary_array(
            scores.ravel(), np.arange(len(words) + 1) * scores.shape[1]
        )
