"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

A text is greedily parsed into the longest phrases that also occur in a language's training sample.
Fewer phrases indicate a closer match: cross entropy is estimated as the phrase count times
log2(sample bytes), divided by the text length in bytes. A suffix automaton built from the sample
finds each longest match with one transition per byte.

Training shuffles only the bounded samples, and prediction does not shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Maximum total sample size across all languages. An automaton takes about 30 bytes per sample
# byte, so this bounds the broadcast size.
MAX_TOTAL_CHARS = 1 << 22

_PIECE_CHARS = 256

# Texts are split into fixed-size lanes for vectorized parsing, so that one very long text does
# not stall the batch. These sizes affect only performance.
_LANE_BYTES = 512
_WARMUP_BYTES = 96
_LANES_PER_BATCH = 8192

_PADDING_SYMBOL = 256
_NON_LETTER_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


def train_automata(
    labelled_df: DataFrame,
    sample_chars: int = 1 << 18,
    max_total_chars: int = MAX_TOTAL_CHARS,
) -> DataFrame:
    """Build a suffix automaton for each language in `labelled_df` (text, lang).

    Returns (lang, sample_bytes, transitions). Texts are split into pieces and hashed into buckets
    per language, keeping the piece with the lowest hash in each bucket. Each sample is therefore
    uniform, independent of row order and deduplicated. It has at most `sample_chars` characters,
    or an equal share of `max_total_chars` if that is less. Rows with a null language or no
    letters are ignored.
    """
    labelled_df = labelled_df.where(F.col("lang").isNotNull())
    n_languages = labelled_df.select("lang").distinct().count()
    if n_languages * _PIECE_CHARS > max_total_chars:
        raise ValueError(f"{n_languages} labels are too many to be languages.")
    n_buckets = max(
        min(sample_chars, max_total_chars // max(n_languages, 1)) // _PIECE_CHARS, 1
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        text = b"".join(
            sorted(map(_normalize_text, pc.utf8_lower(sample["piece"]).to_pylist()))
        )
        transitions = suffix_automaton(text).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "sample_bytes": [len(text)],
                "transitions": [transitions],
            }
        )

    # Split on word boundaries where possible.
    piece_pattern = rf"(?s).{{1,{_PIECE_CHARS}}}(?!\S)|.{{1,{_PIECE_CHARS}}}"
    piece_hash = F.xxhash64("piece")
    return (
        labelled_df.select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(piece_pattern), 0)).alias(
                "piece"
            ),
        )
        .where(F.col("piece").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(piece_hash, n_buckets))
        .agg(F.make_valid_utf8(F.min_by("piece", piece_hash)).alias("piece"))
        .select("lang", "piece")
        .groupBy("lang")
        .applyInArrow(
            build_automaton, "lang string, sample_bytes long, transitions binary"
        )
    )


def identify_language(docs: DataFrame, automata: DataFrame) -> DataFrame:
    """Predict the language of each row in `docs` (doc_id, text).

    Returns (doc_id, lang_pred, score, bits_per_byte). The prediction is the language with the
    lowest cross entropy, with ties broken by name. `score` is its relative margin over the
    second-best language: 0 in a tie, and 1 if there is only one language.

    Texts that are null or have no letters are UNDETERMINED with score 0, as are all texts if
    `automata` is empty. IDs may be null or duplicated, other columns are ignored, and empty input
    produces empty output.
    """
    models = sorted(automata.collect())
    languages = np.array([*(row.lang for row in models), UNDETERMINED], dtype=object)
    bits_per_phrase = np.log2([row.sample_bytes for row in models])
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        [np.frombuffer(row.transitions, np.int64) for row in models]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _normalize_text(text.as_py()) for text in pc.utf8_lower(batch["text"])
            ]
            n_bytes = np.fromiter(map(len, texts), np.int64, len(texts))
            entropy = (
                count_phrases(texts, tables_bc.value)
                * bits_per_phrase
                / n_bytes[:, None]
            )
            entropy = np.pad(
                entropy, ((0, 0), (0, 2)), constant_values=np.finfo(float).max
            )
            best, second_best = np.partition(entropy, 1, axis=1)[:, :2].T
            is_known = batch["has_letter"].to_numpy(zero_copy_only=False) & (
                len(languages) > 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        languages[np.where(is_known, entropy.argmin(1), -1)],
                        pa.string(),
                    ),
                    "score": np.where(is_known, 1 - best / second_best, 0.0),
                    "bits_per_byte": pa.array(best, mask=~is_known),
                }
            )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        text.rlike(r"\p{L}").alias("has_letter"),
    ).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, bits_per_byte double"
    )


def _normalize_text(lowered: str) -> bytes:
    """Replace ASCII non-letters with spaces and leave a single space around each word."""
    return (
        b" "
        + b" ".join(lowered.encode().translate(_NON_LETTER_TO_SPACE).split())
        + b" "
    )


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build the transition table of an automaton that accepts exactly the substrings of `text`.

    A state is an offset into the table, and the initial state is 0. A state has a transition on a
    byte if the entry at state + byte holds that byte in its low nine bits; the remaining bits are
    the next state. Sparse rows are packed by row displacement, so the table is not much longer
    than the number of transitions.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]

    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        row_mask = sum(1 << byte for byte in row)
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | row_mask) >> 1
    table = np.full(offset + 256, _PADDING_SYMBOL, np.int64)
    for offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            table[offset + byte] = offsets[target] << 9 | byte
    return table


def count_phrases(texts: list[bytes], automata: list[np.ndarray]) -> np.ndarray:
    """Count the phrases in the greedy cross-parse of each full text against each automaton.

    A byte that is missing from the sample counts as its own phrase.

    Parses that start at different offsets soon reach a common phrase boundary and are identical
    from there on, so a short warm-up nearly always finds a lane's start state. If the previous
    lane ends in a different state, the lane is reparsed from that state.
    """
    text_indices, lanes, warmups = [], [], []
    for text_idx, text in enumerate(map(memoryview, texts)):
        for start in range(0, len(text), _LANE_BYTES):
            text_indices.append(text_idx)
            lanes.append(text[start : start + _LANE_BYTES])
            warmups.append(text[max(start - _WARMUP_BYTES, 0) : start])

    # No real state uses this offset, so it acts as a dead state with no outgoing transitions.
    dead_states = np.array([len(table) - 256 for table in automata], np.int64)
    restart_tables = [
        np.where(table[:256] & 511 == np.arange(256), table[:256] >> 9, dead_state)
        for table, dead_state in zip(automata, dead_states)
    ]
    start_states, _ = _parse_lanes(
        warmups, automata, restart_tables, dead_states[:, None].repeat(len(lanes), 1)
    )
    end_states, phrase_counts = _parse_lanes(
        lanes, automata, restart_tables, start_states
    )

    is_continuation = np.array([*map(len, warmups), 0]) > 0
    phrase_totals = np.zeros((len(texts), len(automata)), np.int64)
    for lang_idx, (table, restart_table) in enumerate(zip(automata, restart_tables)):
        lang_start_states = start_states[lang_idx]
        lang_end_states = end_states[lang_idx]
        lang_counts = phrase_counts[lang_idx]
        for lane in np.flatnonzero(
            is_continuation[:-1] & (lang_start_states != np.roll(lang_end_states, 1))
        ):
            while (
                is_continuation[lane]
                and lang_start_states[lane] != lang_end_states[lane - 1]
            ):
                lang_start_states[lane] = state = lang_end_states.item(lane - 1)
                n_phrases = 0
                for byte in lanes[lane]:
                    if (entry := table.item(state + byte)) & 511 == byte:
                        state = entry >> 9
                    else:
                        state = restart_table.item(byte)
                        n_phrases = n_phrases + 1
                lang_end_states[lane], lang_counts[lane] = state, n_phrases
                lane += 1
        np.add.at(
            phrase_totals[:, lang_idx], np.array(text_indices, np.int64), lang_counts
        )
    return phrase_totals


def _parse_lanes(
    lanes: list[memoryview],
    automata: list[np.ndarray],
    restart_tables: list[np.ndarray],
    start_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end state and the number of phrases started, for each automaton and lane."""
    end_states = start_states.copy()
    phrase_counts = np.zeros_like(start_states)
    lane_lengths = np.fromiter(map(len, lanes), np.int64, len(lanes))
    longest_first = np.argsort(-lane_lengths)
    for batch_start in range(0, len(lanes), _LANES_PER_BATCH):
        lane_indices = longest_first[batch_start : batch_start + _LANES_PER_BATCH]
        lengths = lane_lengths[lane_indices]
        byte_matrix = np.zeros((len(lane_indices), lengths[0]), np.uint8)
        valid_mask = np.arange(lengths[0]) < lengths[:, None]
        byte_matrix[valid_mask] = np.frombuffer(
            b"".join(lanes[lane] for lane in lane_indices.tolist()), np.uint8
        )
        symbols_by_step = [
            column[:n].astype(np.int64)
            for column, n in zip(byte_matrix.T, valid_mask.sum(axis=0))
        ]
        for lang_idx, (table, restart_table) in enumerate(
            zip(automata, restart_tables)
        ):
            states = start_states[lang_idx, lane_indices]
            match_counts = np.zeros(len(lane_indices), np.int16)
            for symbols in symbols_by_step:
                entries = table.take(states[: len(symbols)] + symbols)
                is_match = entries & 511 == symbols
                match_counts[: len(symbols)] += is_match
                states[: len(symbols)] = np.where(
                    is_match, entries >> 9, restart_table.take(symbols)
                )
            (
                end_states[lang_idx, lane_indices],
                phrase_counts[lang_idx, lane_indices],
            ) = (states, lengths - match_counts)
    return end_states, phrase_counts


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    held_out = fold.eqNullSafe(2)
    predictions = identify_language(docs, train_automata(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
