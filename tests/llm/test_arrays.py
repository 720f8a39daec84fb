import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.arrays import split_evenly, chunk_slices, rebatch_by_key
from freshet.llm.words import Words

TEXT = st.text(st.sampled_from(" \t\n\x0b\x00abÄ́ß語🙂1…"), max_size=40)
TEXTS = st.lists(TEXT, max_size=6)
SIZES = st.lists(st.integers(0, 30), max_size=12).map(
    lambda sizes: np.array(sizes, np.int64)
)


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokenization_and_word_hashes(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    flattened = sum(expected, [])
    assert words.strings().to_pylist() == flattened
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flattened, hashes, strict=True)))
        == len(set(flattened))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_of_letters_extracts_lowercase_letter_runs(texts):
    batch = pa.array(texts, pa.string())
    expected = [
        "".join(run)
        for text in pc.utf8_lower(batch).to_pylist()
        for is_letter, run in groupby(
            text, lambda char: unicodedata.category(char)[0] in "LM"
        )
        if is_letter
    ]
    assert Words.of_letters(batch).strings().to_pylist() == expected


@settings(deadline=None)
@given(SIZES)
def test_splitting_and_chunking_are_lossless_and_respect_size_limits(sizes):
    counts, parts = split_evenly(sizes, 7)
    assert parts.max(initial=0) <= 7
    assert [
        part.sum() for part in np.split(parts, counts.cumsum())[:-1]
    ] == sizes.tolist()
    chunks = [sizes[part].tolist() for part in chunk_slices(sizes, 20)]
    assert sum(chunks, []) == sizes.tolist()
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


@settings(deadline=None)
@given(SIZES.map(np.sort), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": keys // 8}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == (keys // 8).tolist()
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys // 8))
