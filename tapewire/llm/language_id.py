"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled snippets. At inference, each full text is
split into chunks that are batched across documents, and the per-byte probabilities are mean-pooled
for each document. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tapewire.llm.columns import null_to_empty, to_utf8_bytes
from tapewire.llm.gru import PADDING_ID, ByteGru
from tapewire.operators.ordered import top_n_per_group
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

UNDETERMINED = "und"

_SNIPPET_BYTES = 512
_OVERSAMPLING_FACTOR = 1.5
_TRAINING_BYTES, _TRAINING_SEQUENCES = 48, 96
_PIECE_BYTES, _PIECES_AT_ONCE = 256, 1024
_LETTER_PATTERN = r"\p{L}"


def _pad_sequences(sequences: list[bytes], length: int) -> np.ndarray:
    """Lowercase and pad byte sequences into an array of shape (length, batch size)."""
    byte_ids = np.full((len(sequences), length), PADDING_ID, np.int16)
    mask = np.arange(length) < np.array([*map(len, sequences)])[:, None]
    byte_ids[mask] = np.frombuffer(b"".join(sequences).lower(), np.uint8)
    return np.ascontiguousarray(byte_ids.T, np.intp)


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteGru

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, or zeros for an empty text."""
        chunks = (
            (row_index, text[offset : offset + _PIECE_BYTES])
            for row_index, text in enumerate(value.as_py() for value in texts)
            for offset in range(0, len(text), _PIECE_BYTES)
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch in batched(chunks, _PIECES_AT_ONCE):
            row_indices, sequences = zip(*batch)
            byte_probs = self.network.probabilities(
                _pad_sequences(sequences, _PIECE_BYTES)
            )
            np.add.at(sums, list(row_indices), byte_probs.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _sample_snippets(
    labelled_docs: DataFrame, per_language: int, max_snippets: int
) -> dict[str, list[bytes]]:
    """Sample distinct texts round-robin by language, taking one snippet at a pseudorandom offset from each."""
    text = to_utf8_bytes("text")
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(F.length(text) - _SNIPPET_BYTES, lit(0)) + 1).cast(
        "int"
    )
    snippets = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        "lang",
        text_hash.alias("draw"),
        substring(text, start + 1, lit(_SNIPPET_BYTES)).alias("snippet"),
    )
    # Only the lowest hashes can be sampled, so prefilter to avoid shuffling a whole language to one task.
    fraction = _OVERSAMPLING_FACTOR * per_language / approx_count_distinct("draw")
    cutoffs = checkpoint_to_shared_dir(
        snippets.groupBy("lang").agg(((2 * fraction - 1) * 2.0**63).alias("cutoff"))
    )
    candidates = (
        snippets.join(broadcast_if_small(cutoffs), "lang")
        .where("draw <= cutoff")
        .distinct()
    )
    sampled = top_n_per_group(candidates, ["lang"], ["draw"], per_language, "turn")
    by_language = {}
    for row in sampled.orderBy("turn", "lang").limit(max_snippets).collect():
        by_language.setdefault(row.lang, []).append(bytes(row.snippet))
    return {language: sorted(samples) for language, samples in by_language.items()}


def _generate_training_batches(
    snippets: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple]:
    while True:
        labels = rng.integers(len(snippets), size=_TRAINING_SEQUENCES)
        sequences = []
        for label, (index_fraction, offset_fraction) in zip(
            labels, rng.random((len(labels), 2))
        ):
            snippet = snippets[label][int(index_fraction * len(snippets[label]))]
            start = int(offset_fraction * max(len(snippet) - _TRAINING_BYTES + 1, 0))
            sequences.append(snippet[start : start + _TRAINING_BYTES])
        yield _pad_sequences(sequences, _TRAINING_BYTES), labels


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    snippets_per_language: int = 1_000,
    max_snippets: int = 100_000,
    hidden_size: int = 16,
    steps_per_language: int = 60,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and at least one letter in `text`.

    The sample is bounded by `snippets_per_language` and `max_snippets`, at 512 bytes per snippet.
    Languages are weighted equally regardless of frequency. Increase `hidden_size` for dozens of languages.
    """
    snippets = _sample_snippets(labelled_docs, snippets_per_language, max_snippets)
    rng = np.random.default_rng(seed)
    network = ByteGru(len(snippets), hidden_size, rng)
    network.train(
        _generate_training_batches(list(snippets.values()), rng),
        steps_per_language * len(snippets),
    )
    return LanguageModel(list(snippets), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, and its probability as `score`.

    The prediction is "und" with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name. Existing `lang_pred` and `score` columns are
    overwritten. Other columns and duplicate rows pass through unchanged.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.pooled(texts)
        scores = probs.max(axis=1)
        label_ids = np.where(scores > 0, probs.argmax(axis=1), len(model.languages))
        labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    prediction = predict(
        to_utf8_bytes(when(null_to_empty("text").rlike(_LETTER_PATTERN), col("text")))
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
