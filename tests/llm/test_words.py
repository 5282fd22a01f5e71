import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from helioframe.llm.batches import iter_chunk_slices
from helioframe.llm.words import NON_WHITESPACE, split_words

TEXTS = st.lists(st.text("aAb \n\x00é ", max_size=14), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_are_independent_of_adjacent_rows(texts, width):
    words = split_words(pa.array(["skipped", *texts])[1:], NON_WHITESPACE)
    words_by_row = [text.encode().lower().split() for text in texts]
    expected_words = [word for row_words in words_by_row for word in row_words]
    assert [
        word.encode() for word in words.vocabulary.take(words.ids).to_pylist()
    ] == expected_words
    row_spans = zip(words.owners, words.byte_spans, strict=True)
    assert [
        texts[row].encode()[start:end].lower() for row, (start, end) in row_spans
    ] == expected_words

    shingles_by_row = [
        [
            tuple(row_words[i : i + width])
            for i in range(max(len(row_words) - width + 1, bool(row_words)))
        ]
        for row_words in words_by_row
    ]
    row_indices, hashes = words.shingles(width)
    assert row_indices.tolist() == [
        row for row, row_shingles in enumerate(shingles_by_row) for _ in row_shingles
    ]
    shingles = [shingle for row_shingles in shingles_by_row for shingle in row_shingles]
    assert (
        len(set(zip(shingles, hashes.tolist(), strict=True)))
        == len(set(shingles))
        == len(set(hashes.tolist()))
    )


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    slices = iter_chunk_slices(pa.array(["aa", "bb", "c" * 50, "", "d"]), limit=4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]
