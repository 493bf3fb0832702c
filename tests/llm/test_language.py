import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, collect_tuples


def reference_phrase_count(text, sample):
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


BYTE_STRINGS = st.text("ab é\U0010ffff", min_size=1, max_size=60).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=4),
    st.lists(BYTE_STRINGS, min_size=1, max_size=3),
)
def test_phrase_counts_match_naive_substring_search(texts, samples):
    texts = [*texts, texts[0] * 40]
    counts = language.count_phrases(
        texts, list(map(language.suffix_automaton, samples))
    )
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for sample in samples] for text in texts
    ]


def test_handles_long_phrases_and_non_converging_parses():
    samples = [generate_prose(1, 2000).encode(), b"a" * 7]
    texts = [samples[0], samples[0][3000:] + samples[0][:900], b"a" * 20_000, b""]
    counts = language.count_phrases(
        texts, list(map(language.suffix_automaton, samples))
    )
    assert counts[0, 0] == 1
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for sample in samples] for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = language.run_language_id(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows_and_imbalanced_samples(spark):
    sizes = dict(zip(SYLLABLES, (50_000, 500, 2000)))
    train_rows = [
        (0, generate_prose(0, n_words, lang), lang) for lang, n_words in sizes.items()
    ]
    train_rows += [
        (1, None, "dd"),
        (2, "12 + 3", "ee"),
        (3, "qqq qq", None),
        train_rows[1],
    ]
    automata = language.train_automata(
        make_documents_df(spark, train_rows), sample_chars=20_000
    )
    assert {
        row.lang for row in automata.collect() if row.sample_bytes <= 40_000
    } == set(sizes)

    rows = [
        (None, generate_prose(9, 8, "cc").upper(), "aa"),
        (1, generate_prose(9, 300_000, "bb"), "aa"),
    ]
    rows += [(2, generate_prose(9, 8))] * 2 + [(3, None), (4, ""), (5, "12 😀 -")]
    result = language.identify_language(make_documents_df(spark, rows), automata)
    assert collect_multiset(result, "doc_id", "lang_pred") == {
        (None, "cc"): 1,
        (1, "bb"): 1,
        (2, "aa"): 2,
        **{(doc_id, "und"): 1 for doc_id in (3, 4, 5)},
    }
    assert language.identify_language(make_documents_df(spark, []), automata).isEmpty()


def test_handles_ties_single_language_and_empty_training_set(spark):
    def train_and_predict(*languages):
        automata = language.train_automata(
            make_documents_df(spark, [(0, "ab ab", x) for x in languages])
        )
        result = language.identify_language(make_documents_df(spark, ["abc"]), automata)
        return collect_tuples(result, "lang_pred", "score")

    assert train_and_predict("y", "x") == [("x", 0.0)]
    assert train_and_predict("y") == [("y", 1.0)]
    assert train_and_predict() == [("und", 0.0)]
