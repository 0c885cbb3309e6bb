"""Language identification by Ziv-Merhav cross parsing.

Each text is greedily parsed into the longest phrases that occur in a language sample. Fewer
phrases mean a lower cross entropy with that language. See Ziv and Merhav, "A Measure of Relative
Entropy between Individual Sequences" (1993).
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from spokewise.llm.rows import unwrap_rows, wrap_rows
from spokewise.llm.words import iter_decoded

UNDETERMINED = "und"

# More distinct labels than this is treated as bad input. The limit also bounds the model size.
MAX_LANGUAGES = 256

# A sample passage: up to 256 characters, plus up to 32 letters to complete the last word.
_PASSAGE_PATTERN = r"(?s).{1,256}\p{L}{0,32}"

# Texts are split into fixed-size chunks (lanes), which are parsed in vectorised batches.
_LANE_BYTES = 256
_LANES_AT_ONCE = 8192

# Parses that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64

_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_TO_SPACE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

_MODEL_SCHEMA = "lang string, sample_bytes long, states array<int>, symbols array<int>, targets array<int>"


def fit_language_model(
    docs: DataFrame, sample_documents: int = 2000, sample_passages: int = 500
) -> pa.Table:
    """Build a suffix automaton from a sample of each `lang`, one row of transitions per language.

    About `sample_documents` texts per language are split into passages, and `sample_passages`
    distinct passages are selected by hash, so duplicates and long texts cannot dominate a sample.
    Rows with a null `lang` or no letters are ignored. The result can be stored as Parquet.
    """
    labelled = docs.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    languages = counts.take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    counts = docs.sparkSession.createDataFrame(languages, counts.schema)
    passages = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    return (
        labelled.select("lang", "text")
        .join(broadcast(counts), "lang")
        .where(pmod(xxhash64("text"), col("texts")) < sample_documents)
        .select("lang", passages)
        .where(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .where(col("place") <= sample_passages)
        .groupBy("lang")
        .applyInArrow(_build_language_row, _MODEL_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )


def identify_language(docs: DataFrame, model: pa.Table) -> DataFrame:
    """Add `lang_pred` and `score` to every row, based on its full `text`. Requires no shuffle.

    Phrase counts are weighted by the bits needed to index the language's sample, which avoids a
    bias towards larger samples. The score is the predicted language's normalised probability,
    where each extra phrase halves the likelihood; it is near 1 for a confident prediction. Ties
    go to the first language by name.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model is empty.
    Identical texts get identical results. Existing `lang_pred` and `score` columns are replaced.
    Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(
            [_normalise_text(text) for text in iter_decoded(texts)],
            broadcast_model.value,
        )

    predictions = wrap_rows(docs, identify("text").alias("found"))
    return unwrap_rows(
        predictions, lang_pred=col("found.lang"), score=col("found.score")
    )


def _normalise_text(text: str) -> bytes:
    """Return lower-case words with one space around each, or empty bytes if there is no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" %s " % b" ".join(text.lower().encode().translate(_TO_SPACE).split())


def _build_language_row(passages: pa.Table) -> pa.Table:
    sample = _normalise_text(" ".join(passages.sort_by("place")["passage"].to_pylist()))
    edges = [
        (state, symbol, target)
        for state, transitions in enumerate(_build_suffix_automaton(sample))
        for symbol, target in transitions.items()
    ]
    states, symbols, targets = (
        [column] for column in np.array(edges, np.int32).reshape(-1, 3).T
    )
    row = {"lang": passages["lang"][:1], "sample_bytes": [len(sample)]}
    return pa.table(row | {"states": states, "symbols": symbols, "targets": targets})


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the sample's substrings."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions


def _identify_batch(texts: Sequence[bytes], model: pa.Table) -> pa.StructArray:
    labels = np.array([UNDETERMINED, *model["lang"].to_pylist()], object)
    label_indices = np.zeros(len(texts), int)
    scores = np.zeros(len(texts))
    if len(model):
        # A phrase is encoded as either an offset into the sample or a literal byte.
        bits = np.array(
            [math.log2(size + 256) for size in model["sample_bytes"].to_pylist()]
        )
        costs = count_phrases(texts, model) * (bits / bits.max())
        has_letters = np.array([bool(text) for text in texts], bool)
        label_indices = (costs.argmin(axis=1) + 1) * has_letters
        scores = has_letters / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(
            axis=1
        )
    results = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(results, ["lang", "score"])


def count_phrases(texts: Sequence[bytes], model: pa.Table) -> np.ndarray:
    """Count the longest-match phrases for each text (row) and language (column) in `model`."""
    sizes = np.array([len(text) for text in texts], np.int64)
    padding = -sizes % _LANE_BYTES
    text_indices = np.repeat(np.arange(len(texts)), (sizes + padding) // _LANE_BYTES)
    padded = b"".join(
        text + bytes(pad_size) for text, pad_size in zip(texts, padding.tolist())
    )
    lanes = np.asfortranarray(np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES))
    is_continuation = np.diff(text_indices, prepend=-1) == 0

    counts = np.zeros((len(texts), len(model)), np.int64)
    for language in range(len(model)) if len(lanes) else ():
        transitions = (
            model[name][language].values for name in ("states", "symbols", "targets")
        )
        parser = _PhraseParser(*(column.to_numpy() for column in transitions))
        lane_counts = parser.phrases(lanes, is_continuation)
        # Samples never contain a zero byte, so each padding byte was counted as one phrase.
        counts[:, language] = (
            np.bincount(text_indices, lane_counts, len(texts)) - padding
        )
    return counts


class _PhraseParser:
    """A suffix automaton stored as a dense transition table, where a mismatch starts a new phrase.

    Each symbol has an extra state representing a new phrase that starts with it. Symbol 0 stands
    for any byte missing from the sample; a phrase starting with it cannot be extended.
    """

    def __init__(self, states: np.ndarray, symbols: np.ndarray, targets: np.ndarray):
        alphabet = symbols[states == 0]
        root_targets = targets[states == 0]
        width = len(alphabet) + 1
        num_states = int(targets.max(initial=0)) + 1
        self._symbol_of = np.zeros(256, np.intp)
        self._symbol_of[alphabet] = np.arange(1, width)
        self._first_begun = num_states * width

        # Store states as row offsets to save one multiplication per step.
        table = np.empty((num_states + width, width), np.int32)
        table[:] = (num_states + np.arange(width)) * width
        table[states, self._symbol_of[symbols]] = targets * width
        table[num_states + 1 :] = table[root_targets]
        self._table = table.ravel()

    def phrases(self, lanes: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each lane, exactly matching a sequential parse.

        A lane flagged in `is_continuation` must start in the previous lane's exit state. That
        state is predicted by a warm-up pass, and the few mispredicted lanes are reparsed in order.
        No lane is parsed more than twice.
        """
        initial_states = np.full(len(lanes), self._first_begun)
        _, predicted_exits = self._side_by_side(
            lanes[:, -_WARMUP_BYTES:], initial_states
        )
        entries = np.where(is_continuation, np.roll(predicted_exits, 1), initial_states)
        counts, exits = self._side_by_side(lanes, entries)
        for lane in np.flatnonzero(
            is_continuation & (entries != np.roll(exits, 1))
        ).tolist():
            while (
                lane < len(lanes)
                and is_continuation[lane]
                and entries[lane] != exits[lane - 1]
            ):
                entries[lane] = exits[lane - 1]
                counts[lane], exits[lane] = self._alone(lanes[lane], int(entries[lane]))
                lane += 1
        return counts

    def _side_by_side(
        self, lanes: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Parse lanes in vectorised batches and return their phrase counts and exit states."""
        counts = np.zeros(len(lanes), np.int16)
        exits = np.empty_like(entries)
        for start in range(0, len(lanes), _LANES_AT_ONCE):
            batch = slice(start, start + _LANES_AT_ONCE)
            states = entries[batch]
            batch_counts = counts[batch]
            for byte_column in lanes[batch].T:
                states = self._table.take(self._symbol_of.take(byte_column) + states)
                batch_counts += states >= self._first_begun
            exits[batch] = states
        return counts, exits

    def _alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        """Return one lane's phrase count and exit state. Plain Python is faster than NumPy here."""
        table = memoryview(self._table)
        first_start_state = self._first_begun
        count = 0
        for symbol in self._symbol_of[lane].tolist():
            state = table[state + symbol]
            count += state >= first_start_state
        return count, state
