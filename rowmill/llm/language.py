"""Identify document languages with a byte-level convolutional network trained at runtime."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.byte_network import PADDING, ByteNetwork, extract_windows
from rowmill.llm.support.batches import apply_batch_udf, flatten_bytes, enumerate_runs
from rowmill.llm.support.frames import hash_fraction, text_or_empty, with_struct_fields
from rowmill.llm.support.words import build_normalization_table

UNDETERMINED = "und"

# Cap the number of labels to bound the model size.
MAX_LANGUAGES = 1000

_NORMALIZATION_TABLE = np.frombuffer(
    build_normalization_table(rb"[a-z'\x80-\xff]"), np.uint8
)
_EXCERPT_CHARS = 512
_TRAINING_BATCH, _PREDICTION_BATCH = 96, 4096
_TRUNCATED_FRACTION = 0.4
_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return _NORMALIZATION_TABLE[data], offsets


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its output labels."""

    languages: Sequence[str]
    network: ByteNetwork
    window_bytes: int

    def _votes(self, texts: pa.Array) -> np.ndarray:
        """Sum window probabilities per text and language, weighted by each window's letter count."""
        data, offsets = _normalize_texts(texts)
        text_indices, window_indices = enumerate_runs(
            -(-np.diff(offsets) // self.window_bytes)
        )
        starts = offsets[text_indices] + window_indices * self.window_bytes
        ends = offsets[text_indices + 1]
        votes = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _PREDICTION_BATCH):
            batch = slice(batch_start, batch_start + _PREDICTION_BATCH)
            windows = extract_windows(
                data, starts[batch], ends[batch], self.window_bytes
            )
            n_letters = ((windows != ord(" ")) & (windows != PADDING)).sum(axis=0)
            np.add.at(
                votes,
                text_indices[batch],
                self.network.probabilities(windows) * n_letters[:, None],
            )
        return votes

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for each text. Texts must be non-null."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            votes = self._votes(texts.filter(has_letter))
            labels[has_letter] = np.array(self.languages, object)[votes.argmax(axis=1)]
            scores[has_letter] = (votes.max(axis=1) / votes.sum(axis=1)).round(6)
        return pa.StructArray.from_arrays([labels, scores], fields=list(_PREDICTION))


def _sample_excerpts(labelled_docs: DataFrame, max_documents: int) -> pa.Table:
    """Deterministically sample excerpts at hash-based offsets, roughly balanced across languages."""
    docs = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    docs = docs.filter(F.col("lang").isNotNull())
    counts = dict(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_fractions = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit([max_documents / len(counts) / n for n in counts.values()]).cast(
            "array<double>"
        ),
    )
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
    )
    return (
        docs.filter(
            (hash_fraction("text") < sample_fractions[F.col("lang")])
            & F.col("text").rlike(r"\p{L}")
        )
        .select("lang", F.substring("text", start + 1, _EXCERPT_CHARS).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "lang")
        .limit(max_documents)
        .toArrow()
    )


def _generate_training_batches(
    texts: pa.Array, labels: np.ndarray, window_bytes: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield training batches indefinitely, truncating some windows to simulate short texts."""
    data, offsets = _normalize_texts(texts)
    while True:
        indices = rng.integers(len(texts), size=_TRAINING_BATCH)
        is_truncated = rng.random(_TRAINING_BATCH) < _TRUNCATED_FRACTION
        lengths = np.where(
            is_truncated,
            rng.integers(1, window_bytes // 2 + 2, _TRAINING_BATCH),
            window_bytes,
        )
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts) + 1
        )
        yield extract_windows(
            data, starts, np.minimum(starts + lengths, text_ends), window_bytes
        ), labels[indices]


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_documents: int = 8000,
    widths: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    window_bytes: int = 64,
    n_steps: int = 1000,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang` from at most `max_documents` sampled rows.

    The network has `n_filters` filters of each width. The defaults suit a handful of languages;
    increase `n_filters` and `n_steps` for more. Training is deterministic regardless of row order.

    Rows with a null `lang` or no letters are ignored, and duplicates count once. If no rows remain,
    the model has no language labels.
    """
    if not 1 <= min(widths) <= max(widths) <= window_bytes:
        raise ValueError(
            f"filter widths must be from 1 to {window_bytes}, not {widths}"
        )
    sample = _sample_excerpts(labelled_docs, max_documents)
    rng = np.random.default_rng(0)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteNetwork(len(languages), widths, n_filters, rng)
    if len(languages) > 1:
        texts = sample["text"].combine_chunks()
        network.fit(
            _generate_training_batches(texts, labels, window_bytes, rng), n_steps
        )
    return LanguageModel(tuple(languages), network, window_bytes)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns computed from `text` alone, without a shuffle.

    The full text is split into windows whose probabilities are averaged, weighted by letter count.
    The score is the top language's average probability, so mixed-language texts score low. Ties go
    to the language that sorts first. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no language labels.
    """
    return with_struct_fields(
        docs, apply_batch_udf(model.predict, _PREDICTION, text_or_empty("text"))
    )
